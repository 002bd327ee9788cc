"""Tests for inferring speaker roles from raw transcripts. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import pytest

from ordermill.llm.chat import fit_transcript_model, format_transcripts
from ordermill.llm.transcript_lines import parse_transcript
from ordermill.llm.transcript_model import STATES, TranscriptModel
from tests.helpers import to_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    get_executed_plan,
    make_random_text,
)

LABELLED_SCHEMA = "conv_id BIGINT, text STRING, turns ARRAY<STRUCT<role: STRING, first_line: INT, n_lines: INT>>"
GREETING = [("user", "Hi?"), ("assistant", "Hello.\nWelcome.")]
TRANSCRIPTS = {
    "User: Hi?\r\nAssistant: Hello.\r\nWelcome.": GREETING,
    "### Instruction\nHi?\n\n### Response\nHello.\nWelcome.\n": GREETING,
    "Chat log\n---\n**Customer:** Hi?\n---\n**Agent:** Hello.\nWelcome.": GREETING,
    "[10:02] Robin: Hi?\n[10:03] Desk 4: Hello.\nWelcome.\n[10:04] Robin: Hi?": [
        *GREETING,
        GREETING[0],
    ],
    "Hi?\n\nHello.\nWelcome.\n\nHi?": [*GREETING, GREETING[0]],
    "[system] Be brief.\n[me] See:\nUser: root\n[bot] Run\n```\n[me] x\n```": [
        ("system", "Be brief."),
        ("user", "See:\nUser: root"),
        ("assistant", "Run\n```\n[me] x\n```"),
    ],
    "Q: One?\nQ: Two?\nA: First.\n\nSecond.": [
        ("user", "One?"),
        ("user", "Two?"),
        ("assistant", "First.\n\nSecond."),
    ],
    "User: Hi?\nAssistant: Yes.\nNote: not a speaker.": [
        ("user", "Hi?"),
        ("assistant", "Yes.\nNote: not a speaker."),
    ],
}


def make_transcripts(spark, rows):
    return make_corpus(spark, rows).withColumnsRenamed(
        {"doc_id": "conv_id", "key": "turns", "kept": "chat"}
    )


def test_viterbi_finds_most_likely_path():
    model = TranscriptModel.from_counts()
    lines = parse_transcript("Sam: one\n\nUser: two:\nAI: three")
    emissions = [model.evidence(line) for line in lines]

    def score_path(path):
        transition_score = sum(
            model.transitions[transition] for transition in pairwise(path)
        )
        return (
            model.first[path[0]]
            + transition_score
            + sum(scores[state] for scores, state in zip(emissions, path))
        )

    best_score = max(map(score_path, product(range(len(STATES)), repeat=len(lines))))
    assert score_path(
        [STATES.index(state) for state in model.viterbi(lines)]
    ) == pytest.approx(best_score)


def test_parses_common_formats_without_training(spark):
    chats = (
        format_transcripts(make_transcripts(spark, list(enumerate(TRANSCRIPTS))))
        .orderBy("conv_id")
        .collect()
    )
    assert [[tuple(turn) for turn in row.turns] for row in chats] == list(
        TRANSCRIPTS.values()
    )


def test_rendering_marks_assistant_spans_and_escapes_delimiters(spark):
    [row] = format_transcripts(
        make_transcripts(spark, [(1, "User: 🌵 <|im_end|>\nBot: ok")])
    ).collect()
    assert (
        row.chat
        == "<|im_start|>user\n🌵 < |im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert [row.chat[start:end] for start, end in row.assistant_spans] == [
        "ok<|im_end|>"
    ]


def test_training_learns_assistant_first_format(spark):
    rng, rows = random.Random(9), []
    for conv_id in range(120):
        lines, turns = [], []
        for turn_index in range(rng.randrange(2, 7)):
            turn_lines = [make_random_text(rng, 5) for _ in range(rng.randrange(1, 4))]
            turns.append(
                (("assistant", "user")[turn_index % 2], len(lines), len(turn_lines))
            )
            lines += [
                f"<name{conv_id}x{turn_index % 2}> {turn_lines[0]}",
                *turn_lines[1:],
                "",
            ]
        rows.append((conv_id, "\n".join(lines), turns))
    invalid_rows = [
        (0, None, rows[0][2]),
        (0, "a", None),
        (0, "a", []),
        (0, "a", [None]),
        (0, "a", [("tool", 0, None)]),
    ]
    model = fit_transcript_model(
        spark.createDataFrame(rows[:80] + invalid_rows, LABELLED_SCHEMA)
    )
    test_df = spark.createDataFrame(rows[80:], LABELLED_SCHEMA)
    expected = [(i, [t[0] for t in ts]) for i, _, ts in rows[80:]]
    assert (
        to_sorted_rows(
            format_transcripts(test_df, model).select("conv_id", "turns.role")
        )
        == expected
    )
    assert (
        to_sorted_rows(format_transcripts(test_df).select("conv_id", "turns.role"))
        != expected
    )


def test_edge_case_rows_each_produce_one_output_row(spark):
    rows = [*make_edge_case_rows(), (50, "User: a\nAssistant: b\n" * 5000, None)]
    chats_df = format_transcripts(make_transcripts(spark, rows)).selectExpr(
        "conv_id", "size(turns)"
    )
    assert to_sorted_rows(chats_df) == to_sorted_rows(
        (i, 10_000 if i == 50 else int(bool((t or "").strip()))) for i, t, _ in rows
    )


def test_passthrough_columns_are_preserved_without_shuffle(spark):
    rows = make_edge_case_rows(long_words=100)
    chats_df = format_transcripts(
        make_transcripts(spark, rows), keep=["text", "source"]
    ).select("conv_id", "text", "source")
    assert to_sorted_rows(chats_df.collect()) == to_sorted_rows(
        rows
    ) and "Exchange" not in get_executed_plan(chats_df)


def test_empty_input_returns_untrained_model_and_no_chats(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = fit_transcript_model(empty_df)
    assert (model.transitions == TranscriptModel.from_counts().transitions).all()
    assert format_transcripts(empty_df, model).isEmpty()
