"""A hidden Markov model for labelling transcript lines.

A line's hidden state is either the preamble or a role combined with a position: the start of a turn, its continuation,
or the gap after it. A line's features are conditionally independent given its state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np

from ordermill.llm.transcript_lines import FEATURES, ROLES, SEPARATORS, Line

START, PREAMBLE = "start", "preamble"
STATES = (
    PREAMBLE,
    *(f"{role} {part}" for role, part in product(ROLES, ("opens", "continues", "gap"))),
)
NEXT = "next"
# Pseudocounts: typical events get the prior count for their kind, and every allowed event gets additive smoothing.
PRIOR_COUNTS = {NEXT: 2.0, "speaker": 20.0, "form": 2.0, "previous": 2.0}
SMOOTHING_COUNT = 0.05
Event = tuple[str, str, str]


@dataclass(frozen=True)
class TranscriptModel:
    """Initial-state, transition and per-feature emission log probabilities."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: tuple[dict[str, np.ndarray], ...]

    @classmethod
    def from_counts(
        cls, counts: Mapping[Event, float] | None = None
    ) -> TranscriptModel:
        """Fit a model to (state, feature or ``NEXT``, value) counts. Without counts, priors cover common layouts."""
        counts = Counter(counts) + Counter(
            {event: PRIOR_COUNTS[event[1]] for event in _iter_prior_events()}
        )

        def fit_log_probs(
            states: Iterable[str], feature: str, values: tuple[str, ...]
        ) -> np.ndarray:
            events = [[(state, feature, value) for value in values] for state in states]
            table = np.array(
                [
                    [
                        _is_allowed_event(*event) * (counts[event] + SMOOTHING_COUNT)
                        for event in row
                    ]
                    for row in events
                ]
            )
            with np.errstate(divide="ignore"):
                return np.log(table / table.sum(axis=1, keepdims=True))

        emissions = (
            dict(zip(values, fit_log_probs(STATES, name, values).T))
            for name, values in FEATURES.items()
        )
        return cls(
            fit_log_probs([START], NEXT, STATES)[0],
            fit_log_probs(STATES, NEXT, STATES),
            tuple(emissions),
        )

    def evidence(self, line: Line) -> np.ndarray:
        """Return the emission log probability of a line's features for each state."""
        return sum(table[value] for table, value in zip(self.emissions, line.features))

    def viterbi(self, lines: list[Line]) -> list[str]:
        """Return the most likely state sequence. Ties are broken in favour of the earlier entry in ``STATES``."""
        if not lines:
            return []
        best_scores = self.first + self.evidence(lines[0])
        backpointers = np.zeros((len(lines), len(STATES)), np.int8)
        for i, line in enumerate(lines[1:], start=1):
            path_scores = best_scores[:, None] + self.transitions
            backpointers[i] = path_scores.argmax(axis=0)
            best_scores = path_scores.max(axis=0) + self.evidence(line)
        path = [best_scores.argmax()]
        for i in range(len(lines) - 1, 0, -1):
            path.append(backpointers[i, path[-1]])
        return [STATES[state] for state in reversed(path)]


def extract_events(lines: list[Line], states: list[str]) -> Iterator[Event]:
    """Yield the transition and emission events of one labelled transcript."""
    for line, prev_state, state in zip(lines, [START, *states], states):
        yield prev_state, NEXT, state
        yield from (
            (state, feature, value) for feature, value in zip(FEATURES, line.features)
        )


def _is_allowed_event(state: str, feature: str, value: str) -> bool:
    """Check whether a transition or emission satisfies the model's structural constraints.

    A turn must start before it can continue or end, the preamble can only come first, and neither the preamble nor
    a gap may contain turn content.
    """
    if feature == "form" and state.endswith(("opens", "gap")):
        return state.endswith("gap") == (value in SEPARATORS)
    if feature == "speaker" and state == PREAMBLE:
        return value not in (*ROLES, "unmarked")
    if feature != NEXT or value.endswith("opens"):
        return True
    if value == PREAMBLE:
        return state in (START, PREAMBLE)
    role = value.split()[0]
    return state in (f"{role} opens", f"{role} continues", value)


def _iter_prior_events() -> Iterator[Event]:
    yield from product(
        (START, PREAMBLE), [NEXT], (PREAMBLE, "system opens", "user opens")
    )
    yield from product([PREAMBLE], ["speaker"], ("nobody", "other style"))
    yield from product([PREAMBLE], ["form"], ("text", *SEPARATORS))
    yield from product(["user opens"], ["speaker"], ("first stranger", "unmarked"))
    yield from product(
        ["assistant opens"], ["speaker"], ("second stranger", "unmarked")
    )
    for role, next_role in (
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    ):
        opens = f"{role} opens"
        continues = f"{role} continues"
        gap = f"{role} gap"
        yield from product([opens], ["speaker"], (role, f"cited {role}"))
        yield from product([opens], ["form"], ("text", "question", "lead-in"))
        yield from product(
            [opens], ["previous"], ("nothing", *SEPARATORS, "code", "bare text")
        )
        yield from product(
            [continues], ["speaker"], ("nobody", "other style", "later stranger")
        )
        yield from product(
            [continues], ["previous"], ("text", "code", "lead-in", "bare text")
        )
        yield gap, "speaker", "nobody"
        yield from product([gap], ["form"], SEPARATORS)
        yield from product(
            (opens, continues, gap), [NEXT], (continues, gap, f"{next_role} opens")
        )
