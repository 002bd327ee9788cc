"""Extract per-line features from a raw chat transcript: the speaker, the line's form and the previous line's form."""

import re
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

# Speaker names that map to each role.
ROLE_ALIASES = {
    "system": ("context", "developer", "instructions", "sys", "system"),
    "user": (
        "client",
        "customer",
        "human",
        "instruction",
        "me",
        "prompt",
        "q",
        "question",
        "user",
        "you",
    ),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "assistant",
        "bot",
        "chatbot",
        "model",
        "response",
        "support",
    ),
}
ROLES = tuple(ROLE_ALIASES)
# Unknown names are labelled in order of first appearance; an explicit user or assistant occupies its own slot.
UNKNOWN_SPEAKERS = ("first stranger", "second stranger", "later stranger")
SEPARATORS = ("blank", "rule")
# Possible values of each feature. A role is "cited" directly after a lead-in, "unmarked" starts a paragraph in a
# transcript with no speaker markers, and "bare text" is a line in a transcript with no separators between turns.
FEATURES = {
    "speaker": (
        *ROLES,
        *(f"cited {role}" for role in ROLES),
        *UNKNOWN_SPEAKERS,
        "other style",
        "nobody",
        "unmarked",
    ),
    "form": (*SEPARATORS, "code", "quoted", "lead-in", "question", "text"),
    "previous": ("nothing", *SEPARATORS, "code", "lead-in", "text", "bare text"),
}

_NAME_PATTERN = r"([^\W\d_]\w{0,19}(?: \w{1,20})?)"
# An optional timestamp, then a name as a heading, in bold, in square or angle brackets, or followed by a colon.
_SPEAKER_MARKER_RE = re.compile(
    r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
    rf"(?:#{{1,6}} {_NAME_PATTERN}:?$|\*\*{_NAME_PATTERN}:?\*\*:?|\[{_NAME_PATTERN}\]:?|<\|?{_NAME_PATTERN}\|?>|{_NAME_PATTERN}:(?= |$)) ?"
)
_HORIZONTAL_RULE_RE = re.compile(r"\s*[-=*_]{3,}+\s*")
_ROLE_BY_ALIAS = {name: role for role, names in ROLE_ALIASES.items() for name in names}


class Line(NamedTuple):
    """A parsed line: its raw text, the content after any speaker marker, and its value for each of ``FEATURES``."""

    text: str
    speech: str
    features: tuple[str, str, str]


def parse_transcript(transcript: str) -> list[Line]:
    """Parse a transcript into lines. Only markers in its most frequent style identify speakers."""
    texts = re.split(r"\r?\n", transcript) if transcript else []
    markers = [_SPEAKER_MARKER_RE.match(text) for text in texts]
    contents = [
        text[marker.end() :] if marker else text for text, marker in zip(texts, markers)
    ]
    forms = _classify_line_forms(texts, contents)
    markers = [
        None if form == "code" else marker for marker, form in zip(markers, forms)
    ]
    speakers = (
        _identify_speakers(markers, forms)
        if any(markers)
        else _mark_paragraph_starts(forms)
    )
    has_separators = any(
        form in SEPARATORS and speaker != "nobody"
        for form, speaker in zip(forms, speakers[1:])
    )
    informative_forms, default_form = (
        (("code", "lead-in", *SEPARATORS), "text")
        if has_separators
        else (("code", "lead-in"), "bare text")
    )
    prev_forms = [
        "nothing",
        *(form if form in informative_forms else default_form for form in forms),
    ]
    return list(map(Line, texts, contents, zip(speakers, forms, prev_forms)))


def _classify_line_forms(texts: list[str], contents: list[str]) -> list[str]:
    forms = list(map(_classify_line_form, texts, contents))
    fences = [i for i, content in enumerate(contents) if content.startswith("```")]
    for opening, closing in zip(fences[::2], fences[1::2]):
        forms[opening + 1 : closing + 1] = ["code"] * (closing - opening)
    return forms


def _classify_line_form(text: str, content: str) -> str:
    if not text.strip():
        return "blank"
    if _HORIZONTAL_RULE_RE.fullmatch(text):
        return "rule"
    if text.startswith((">", " ", "\t")):
        return "quoted"
    return {":": "lead-in", "?": "question"}.get(content.rstrip()[-1:], "text")


def _mark_paragraph_starts(forms: list[str]) -> list[str]:
    flag_pairs = pairwise(form in SEPARATORS for form in ("blank", *forms))
    return [
        "unmarked" if prev_is_sep and not is_sep else "nobody"
        for prev_is_sep, is_sep in flag_pairs
    ]


def _identify_speakers(markers: list[re.Match | None], forms: list[str]) -> list[str]:
    dominant_style = Counter(
        marker.lastindex for marker in markers if marker
    ).most_common(1)[0][0]
    names = [marker and (marker[dominant_style] or "").casefold() for marker in markers]
    cited_flags = [form == "lead-in" for form in ("nothing", *forms)]
    explicit_roles = {
        _ROLE_BY_ALIAS.get(name)
        for name, is_cited in zip(names, cited_flags)
        if not is_cited
    }
    free_labels = (
        label
        for role, label in zip(("user", "assistant"), UNKNOWN_SPEAKERS)
        if role not in explicit_roles
    )
    label_by_name = dict(
        zip(
            dict.fromkeys(
                name for name in names if name and name not in _ROLE_BY_ALIAS
            ),
            free_labels,
        )
    )

    def resolve_speaker(name: str | None, is_cited: bool) -> str:
        if not name:
            return "nobody" if name is None else "other style"
        if name in _ROLE_BY_ALIAS:
            return f"cited {_ROLE_BY_ALIAS[name]}" if is_cited else _ROLE_BY_ALIAS[name]
        return label_by_name.get(name, UNKNOWN_SPEAKERS[-1])

    return list(map(resolve_speaker, names, cited_flags))
