"""Turning raw chat transcripts of any layout into turns with roles, and those into one canonical format."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import slice_batches
from ordermill.llm.transcript_lines import ROLES, Line, parse_transcript
from ordermill.llm.transcript_model import PREAMBLE, TranscriptModel, extract_events
from ordermill.schemas import require_columns

# The turn delimiters of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "chat": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Count the model's events over all ``labelled`` transcripts: text, and turns of (role, first_line, n_lines).

    A transcript without text or turns, or with a null or unknown value in a turn, teaches nothing. Only the few
    hundred possible events are shuffled and collected.
    """
    rows = require_columns(
        labelled, ["text", "turns"], "the labelled transcripts"
    ).select("text", "turns")
    # The tasks skip bad labels. A filter would be pushed into the expressions that make them, and redo those per turn.
    counted = rows.withColumn(
        "text", F.expr("coalesce(CAST(text AS STRING), '')")
    ).mapInArrow(
        _count_events, "state STRING, feature STRING, value STRING, count BIGINT"
    )
    totals = counted.groupBy("state", "feature", "value").agg(F.sum("count")).collect()
    return TranscriptModel.from_counts(
        {tuple(event): count for *event, count in totals}
    )


def format_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Recover the turns of each transcript (conv_id, text) by Viterbi decoding, and render them as ChatML.

    Returns one row per input row, also for repeated rows and null ids: conv_id, turns (role, text), chat, and
    assistant_spans (the code points of the chat to train on, end exclusive). Preambles, markers and the gaps between
    turns are dropped, and a turn delimiter inside a text is defused by a space. A null or empty text has no turns, a
    long one is read whole, and an empty table gives no rows. The columns to ``keep`` follow those four, and all others
    are ignored. Nothing is shuffled.
    """
    model, kept = model or TranscriptModel.from_counts(), [
        f"kept_{number}" for number in range(len(keep))
    ]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chats = [
                _format_transcript(model, **row)
                for row in batch.drop_columns(kept).to_pylist()
            ]
            columns = (
                pa.RecordBatch.from_pylist(chats, _FORMATTED_SCHEMA).columns
                + batch.select(kept).columns
            )
            yield pa.record_batch(columns, names=_FORMATTED_SCHEMA.names + kept)

    rows = require_columns(
        transcripts, ["conv_id", "text", *keep], "the transcripts"
    ).select(
        F.expr("CAST(conv_id AS BIGINT) AS conv_id"),
        F.expr("coalesce(CAST(text AS STRING), '') AS text"),
        *(F.col(name).alias(own) for name, own in zip(keep, kept)),
    )
    schema = StructType(
        [*from_arrow_schema(_FORMATTED_SCHEMA), *(rows.schema[own] for own in kept)]
    )
    return rows.mapInArrow(parse, schema).toDF(*_FORMATTED_SCHEMA.names, *keep)


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in slice_batches(batches):
        for row in batch.to_pylist():
            if row["text"] and row["turns"] and all(map(_is_valid_turn, row["turns"])):
                lines = parse_transcript(row["text"])
                counts.update(
                    extract_events(lines, _turns_to_states(row["turns"], len(lines)))
                )
    if counts:
        yield pa.record_batch(
            [*zip(*counts), list(counts.values())],
            names=["state", "feature", "value", "count"],
        )


def _is_valid_turn(turn: dict | None) -> bool:
    if turn is None or None in (turn["first_line"], turn["n_lines"]):
        return False
    return turn["role"] in ROLES and turn["first_line"] >= 0 and turn["n_lines"] > 0


def _turns_to_states(turns: list[dict], n_lines: int) -> list[str]:
    opening = {turn["first_line"]: turn for turn in turns}
    states, turn = [], None
    for number in range(n_lines):
        turn = opening.get(number, turn)
        if turn is None:
            states.append(PREAMBLE)
        elif number == turn["first_line"]:
            states.append(f"{turn['role']} opens")
        else:
            states.append(
                f"{turn['role']} {'continues' if number < turn['first_line'] + turn['n_lines'] else 'gap'}"
            )
    return states


def _states_to_turns(lines: list[Line], states: list[str]) -> list[dict[str, str]]:
    spoken: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, states):
        role, _, part = state.partition(" ")
        if part == "opens":
            spoken.append((role, [line.speech] if line.speech else []))
        elif part == "continues":
            spoken[-1][1].append(line.text)
    return [{"role": role, "text": "\n".join(texts)} for role, texts in spoken]


def _format_transcript(model: TranscriptModel, conv_id: int | None, text: str) -> dict:
    lines = parse_transcript(text)
    turns = _states_to_turns(lines, model.viterbi(lines))
    parts, spans, length = [], [], 0
    for turn in turns:
        head = f"{TURN_START}{turn['role']}\n"
        body = re.sub(r"<(?=\|im_(?:start|end)\|>)", "< ", turn["text"]) + TURN_END
        if turn["role"] == "assistant":
            spans.append(
                {"start": length + len(head), "end": length + len(head) + len(body)}
            )
        parts.append(f"{head}{body}\n")
        length += len(parts[-1])
    return {
        "conv_id": conv_id,
        "turns": turns,
        "chat": "".join(parts),
        "assistant_spans": spans,
    }
