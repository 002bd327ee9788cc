"""Detect PII by bootstrapped contextual extraction, using only Spark SQL.

Validated regex matches provide the *base* spans, whose values are the seed entities. Anything that looks like an
identifier is a *candidate*, and the one or two words on either side are its context *patterns*, such as
``reach me _``. Bootstrapping iterates over the bipartite graph of patterns and values: each pattern is scored by the
known entities it extracts, and the other values of high-confidence patterns become known entities. This finds
identifiers in formats that no rule covers.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import documents, materialize
from ordermill.llm.text_spans import drop_overlapping_spans, let, find_matches
from ordermill.operators.joins import select_hot_keys, lookup_join

MAX_BROADCAST_CUES = 1_000_000
CONTEXT_CHARS = 64


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    terms = F.transform(
        digits, lambda digit, i: F.when(i % 2 == 0, digit).otherwise(2 * digit)
    )
    luhn_sum = F.aggregate(
        terms,
        F.lit(0),
        lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: a prefilter regex (``hint``), a match regex (``pattern``) and a match validator (``check``)."""

    hint: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)


# Possessive quantifiers and lookbehinds don't change the matches; they avoid quadratic time and stack overflows on long runs.
BASE_FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": PiiFormat(
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    "card": PiiFormat("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiFormat(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
_CANDIDATE_FORMAT = PiiFormat(
    r"[0-9@\[]",
    r"(?<![\p{L}0-9@_.%+/-])(?:"
    # Match 6+ digits with optional separators, a 6+ character token with a digit or @, or an email using "[at]".
    r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![\p{L}@_])"
    r"|(?=[A-Za-z_.%+/-]*+[0-9@])[A-Za-z0-9@](?:[.%+/-]*+[A-Za-z0-9@_]){5,}+"
    r"|[A-Za-z0-9._-]++ ?\[at\] ?[A-Za-z0-9-]++(?:(?:\.| ?\[dot\] ?)[A-Za-z0-9-]++)++)",
)
# Context patterns whose values are used as seed entities, mapped to their PII kind.
SEED_PATTERNS = {
    "account number _": "account",
    "api key _": "secret",
    "iban _": "account",
    "passport number _": "passport",
    "password _": "secret",
    "token _": "secret",
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings, including the thresholds for trusting a pattern.

    A pattern must extract at least ``min_support`` known entities. Their total confidence, divided by one more than
    the pattern's distinct value count, must reach ``min_confidence``. Of all corpus occurrences of its words, the
    fraction next to a candidate must reach ``min_selectivity``, which excludes generic patterns such as ``the _``.
    """

    seed_patterns: Mapping[str, str] = field(default_factory=lambda: SEED_PATTERNS)
    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.2
    rounds: int = 5


@dataclass(frozen=True)
class PiiResult:
    """Detected PII spans, with the entities and patterns that support them.

    ``documents``: doc_id and spans, an array of (start, end, kind, confidence, learned) in code points with the end
    exclusive, ordered by start and then by base kind. ``entities``: value, kind, confidence and the round in which
    it was learned (0 for seeds). ``patterns``: each trusted pattern with its kind and confidence.
    """

    documents: DataFrame
    entities: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> PiiResult:
    """Find each text's base spans, plus candidates that match a known entity and do not overlap a base span.

    ``seeds`` (value, kind) supplies additional seed entities. The result has one row per input row, including
    duplicate rows and null doc_ids, but duplicates do not increase a pattern's support. Null and empty texts have no
    spans, and long texts are not truncated. Confidence ties go to the kind that sorts last. Empty input returns no
    rows.
    """
    text = F.col("text")
    mention_columns = {
        "row_no": F.monotonically_increasing_id(),
        "base": _find_base_spans(text),
        "candidates": _find_candidates(text),
    }
    mentions = materialize(documents(docs).withColumns(mention_columns).drop("text"))
    candidates = mentions.selectExpr("row_no", "inline(candidates)")
    edges = materialize(
        candidates.selectExpr("value", "explode(patterns) AS pattern")
        .groupBy("pattern", "value")
        .count()
    )
    entities = materialize(_build_seed_entities(mentions, edges, seeds, config))
    graph = materialize(_filter_selective_edges(edges, documents(docs), config))
    for round_no in range(1, config.rounds + 1):
        extracted = graph.join(entities, "value", "left_anti").join(
            _select_trusted_patterns(graph, entities, config), "pattern"
        )
        new_entities = materialize(
            _select_most_confident(extracted).withColumn("round", F.lit(round_no))
        )
        if not new_entities.count():
            break
        entities = entities.unionByName(new_entities)

    non_overlapping = mentions.select(
        "row_no", F.inline(drop_overlapping_spans(F.col("candidates"), F.col("base")))
    )
    learned_spans = lookup_join(
        non_overlapping.drop("patterns"),
        entities,
        "value",
        "row_no",
        hot=select_hot_keys(edges, "value"),
    )
    learned_spans = learned_spans.groupBy("row_no").agg(
        F.expr(
            f"collect_list(struct(start, {len(BASE_FORMATS)} AS priority, end, kind, confidence)) AS learned"
        )
    )
    base_spans_expr = "transform(base, b -> struct(b.start, b.priority, b.end, b.kind, 1D AS confidence))"
    span_struct = f"struct(s.start, s.end, s.kind, s.confidence, s.priority = {len(BASE_FORMATS)} AS learned)"
    spans_expr = f"transform(sort_array(concat({base_spans_expr}, coalesce(learned, array()))), s -> {span_struct}) AS spans"
    results = mentions.join(learned_spans, "row_no", "left").selectExpr(
        "doc_id", spans_expr
    )
    return PiiResult(
        results, entities, _select_trusted_patterns(graph, entities, config)
    )


def _find_valid_matches(text: Column, form: PiiFormat) -> Column:
    valid_matches = F.filter(
        find_matches(text, form.pattern), lambda match: form.check(match.value)
    )
    return F.when(text.rlike(form.hint), valid_matches).otherwise(F.array())


def _find_base_spans(text: Column) -> Column:
    def find_spans_of_kind(priority: int, kind: str) -> Column:
        labels = F.lit(priority).alias("priority"), F.lit(kind).alias("kind")
        return F.transform(
            _find_valid_matches(text, BASE_FORMATS[kind]),
            lambda match: F.struct(
                *(match[name].alias(name) for name in ("start", "end", "value")),
                *labels,
            ),
        )

    return F.concat(
        *(
            find_spans_of_kind(priority, kind)
            for priority, kind in enumerate(BASE_FORMATS)
        )
    )


def _extract_context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _find_candidates(text: Column) -> Column:
    def with_patterns(match: Column) -> Column:
        before = F.reverse(
            _extract_context_words(F.right(match.before, F.lit(CONTEXT_CHARS)))
        )
        after = _extract_context_words(F.left(match.after, F.lit(CONTEXT_CHARS)))
        patterns = let(
            F.array(before, after),
            lambda context: _build_context_patterns(context[0], context[1]),
        )
        return F.struct(
            *(match[name].alias(name) for name in ("start", "end", "value")),
            patterns.alias("patterns"),
        )

    return F.transform(_find_valid_matches(text, _CANDIDATE_FORMAT), with_patterns)


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build a candidate's context patterns from the words before and after it, both ordered nearest first."""
    space, placeholder = F.lit(" "), F.lit("_")
    patterns = F.array(
        F.concat(F.get(before, 0), space, placeholder),
        F.concat(F.get(before, 1), space, F.get(before, 0), space, placeholder),
        F.concat(placeholder, space, F.get(after, 0)),
        F.concat(placeholder, space, F.get(after, 0), space, F.get(after, 1)),
    )
    return F.array_compact(patterns)


def _build_seed_entities(
    mentions: DataFrame,
    edges: DataFrame,
    seeds: DataFrame | None,
    config: BootstrapConfig,
) -> DataFrame:
    entities = mentions.selectExpr("inline(base)").select("value", "kind")
    if config.seed_patterns:
        kind_by_pattern = F.create_map(
            *map(F.lit, chain.from_iterable(config.seed_patterns.items()))
        )
        entities = entities.union(
            edges.select("value", F.try_element_at(kind_by_pattern, "pattern"))
        )
    if seeds is not None:
        entities = entities.union(seeds.select("value", "kind"))
    return _select_most_confident(
        entities.dropna().withColumn("confidence", F.lit(1.0))
    ).withColumn("round", F.lit(0))


def _select_most_confident(entities: DataFrame) -> DataFrame:
    best = entities.groupBy("value").agg(
        F.expr("max(struct(confidence, kind)) AS best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _filter_selective_edges(
    edges: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Keep the edges of patterns with enough distinct values and selectivity, adding each pattern's value count."""
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("n_values"), F.sum("count").alias("mentions")
    )
    words_expr = "array_remove(split(pattern, ' '), '_')"
    ngram_hash = F.expr(f"xxhash64({words_expr}[0], get({words_expr}, 1))")
    patterns = materialize(
        patterns.where(F.col("n_values") >= config.min_support).withColumn(
            "cue", ngram_hash
        )
    )

    corpus_words = texts.select(
        _extract_context_words(F.col("text")).alias("words")
    ).selectExpr("words", "posexplode_outer(words)")
    ngrams = corpus_words.selectExpr(
        "explode(array(xxhash64(col), xxhash64(col, nvl(get(words, pos + 1), '')))) AS cue"
    )
    if patterns.count() <= MAX_BROADCAST_CUES:
        ngrams = ngrams.join(F.broadcast(patterns.select("cue")), "cue", "left_semi")
    pattern_counts = patterns.join(ngrams.groupBy("cue").count(), "cue")
    selective_patterns = materialize(
        pattern_counts.where(
            F.col("mentions") >= config.min_selectivity * F.col("count")
        )
    )
    hot_keys = select_hot_keys(patterns, "pattern", "n_values")
    return lookup_join(
        edges.drop("count"),
        selective_patterns.select("pattern", "n_values"),
        "pattern",
        "value",
        hot=hot_keys,
    )


def _select_trusted_patterns(
    graph: DataFrame, entities: DataFrame, config: BootstrapConfig
) -> DataFrame:
    by_kind = graph.join(entities, "value").groupBy("pattern", "n_values", "kind")
    # Sum as decimals so that the result does not depend on row order.
    scores = by_kind.agg(
        F.count("*").alias("support"),
        F.expr("sum(CAST(confidence AS DECIMAL(8, 6))) AS mass"),
    )
    patterns = scores.groupBy("pattern", "n_values").agg(
        F.expr("max(struct(mass, kind)).kind AS kind"),
        F.expr("CAST(sum(mass) AS DOUBLE) / (n_values + 1) AS confidence"),
        F.sum("support").alias("support"),
    )
    is_trusted = (F.col("support") >= config.min_support) & (
        F.col("confidence") >= config.min_confidence
    )
    return patterns.where(is_trusted).select("pattern", "kind", "confidence")
