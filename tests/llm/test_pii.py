"""Tests for base PII spans against reference regexes, and for bootstrapping. All identifiers are synthetic."""

import hashlib
import random
import re

from ordermill.llm import pii, queries
from ordermill.llm.pii import BootstrapConfig, detect_pii
from ordermill.llm.text_spans import drop_overlapping_spans
from tests.helpers import make_df, to_sorted_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus, read_sample_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << (i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[tuple]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def get_learned_values(result: pii.PiiResult, texts: list[str]) -> set[tuple]:
    spans = (
        (texts[row.doc_id], span)
        for row in result.documents.collect()
        for span in row.spans
    )
    return {
        (text[span.start : span.end], span.kind) for text, span in spans if span.learned
    }


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    parts = [
        "4111111111111111",
        "4111 1111",
        "+1 (555) ",
        "10.0.0.255",
        "256",
        "a@b.c",
        "🌵",
        *"@._-+ \n019xé",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(40))), None)
        for doc_id in range(100, 900)
    ]
    rows += [
        (20, "a@b.c_d@e.f 0001.2.3.4", None),
        (21, "1 " * 20_000, None),
        (22, "🌵 1.2.3.4," * 3000, None),
    ]
    rows += make_edge_case_rows()
    result = detect_pii(make_corpus(spark, rows)).documents.collect()
    actual = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if not s.learned])
        for row in result
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(
        (doc_id, find_base_spans(text)) for doc_id, text, _ in rows
    )


def test_bootstrapping_finds_unseen_identifiers_over_multiple_rounds(
    spark, monkeypatch, at_scale
):
    local_phones = [f"030-555-01{number}" for number in range(10, 14)]
    texts = [f"please ring +49 30 555 020{number}" for number in range(20)]
    texts += [f"please ring {number}" for number in local_phones] + [
        f"hotline: {number}" for number in local_phones
    ]
    texts += ["hotline: 555/0199", "or just 555/0199 alone", "the 20240101 release"]
    # "the" is a low-precision cue: it precedes known entities, but far more often precedes ordinary words.
    texts += [f"the 10.0.0.{number}" for number in range(5)] + [
        "the cat and the dog"
    ] * 20
    expected = {(value, "phone") for value in (*local_phones, "555/0199")}
    for broadcast_limit in (pii.MAX_BROADCAST_CUES, 0):
        monkeypatch.setattr(pii, "MAX_BROADCAST_CUES", broadcast_limit)
        result = detect_pii(make_corpus(spark, list(enumerate(texts))))
        assert get_learned_values(result, texts) == expected
    round_by_value = dict(result.entities.select("value", "round").collect())
    assert (round_by_value[local_phones[0]], round_by_value["555/0199"]) == (1, 2)
    assert {row.pattern for row in result.patterns.collect()} == {
        "ring _",
        "please ring _",
        "hotline _",
    }


def test_custom_seeds_add_entity_type_and_duplicates_add_no_support(spark):
    texts = (
        [f"badge E-1000{number}" for number in range(4)]
        + ["locker E-10000"] * 9
        + ["locker Z-99999"]
    )
    seed_rows = [(f"E-1000{number}", "staff") for number in range(3)]
    seeds = make_df(
        spark, {"value": "STRING", "kind": "STRING"}, *seed_rows, (None, None)
    )
    result = detect_pii(
        make_corpus(spark, list(enumerate(texts))),
        seeds,
        BootstrapConfig(seed_patterns={}, rounds=1),
    )
    assert get_learned_values(result, texts) == {
        (f"E-1000{number}", "staff") for number in range(4)
    }


def test_drop_overlapping_spans_matches_brute_force(spark):
    rng = random.Random(4)

    def make_random_spans() -> list[tuple]:
        return [
            (start, start + rng.choice([1, 2, 3, 25]))
            for start in rng.choices(range(90), k=rng.randrange(18))
        ]

    rows = [(row_id, make_random_spans(), make_random_spans()) for row_id in range(400)]
    spans_type = "ARRAY<STRUCT<start: INT, end: INT>>"
    spans_df = spark.createDataFrame(
        rows, f"id INT, spans {spans_type}, others {spans_type}"
    )
    actual = dict(
        spans_df.select(
            "id", drop_overlapping_spans(spans_df.spans, spans_df.others)
        ).collect()
    )
    for row_id, spans, others in rows:
        assert actual[row_id] == [
            (a, b)
            for a, b in spans
            if not any(start < b and a < end for start, end in others)
        ]


def test_detects_all_identifiers_in_long_document(spark):
    text = " ".join(
        f"u{number}@example.org token ab{number:07d}" for number in range(20_000)
    )
    spans_df = detect_pii(make_corpus(spark, [(1, text)])).documents.selectExpr(
        "inline(spans)"
    )
    assert to_sorted_rows(spans_df.groupBy("kind", "learned").count()) == [
        ("email", False, 20_000),
        ("secret", True, 20_000),
    ]


def test_empty_input_produces_no_detections(spark):
    assert detect_pii(make_corpus(spark, [])).documents.isEmpty()


def test_query_counts_and_hashes_base_spans(spark, sample_dir):
    result = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text, _ in read_sample_rows(sample_dir):
        spans, row = [
            ":".join(map(str, span)) for span in find_base_spans(text)
        ], result.pop(doc_id)
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
    assert not result
