"""Column expressions for regex match offsets. Spark's built-in extraction functions return only the matched text."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not produce empty matches.

    Each is a struct of start and end (code points, end exclusive), value, and the unmatched text before and after.
    """

    def locate_matches(parts: Column) -> Column:
        lengths = F.transform(
            parts.values, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        return let(
            _prefix_scan(lengths, add),
            lambda ends: F.transform(parts.values, make_span_fn(parts.gaps, ends)),
        )

    def make_span_fn(gaps: Column, ends: Column) -> Callable[[Column, Column], Column]:
        return lambda value, i: F.struct(
            (ends[i] - F.length(value)).alias("start"),
            ends[i].alias("end"),
            value.alias("value"),
            gaps[i].alias("before"),
            gaps[i + 1].alias("after"),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    return let(F.struct(values.alias("values"), gaps.alias("gaps")), locate_matches)


def drop_overlapping_spans(spans: Column, other_spans: Column) -> Column:
    """Return the ``spans`` that overlap none of ``other_spans``, which may be unsorted and overlap each other.

    A binary search finds the other spans that start before a span ends. The span is kept if none of those extends
    past its start.
    """

    def filter_spans(sorted_bounds: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span: F.coalesce(
                F.get(max_ends, find_last_candidate(sorted_bounds, span)) <= span.start,
                F.lit(True),
            ),
        )

    def find_last_candidate(sorted_bounds: Column, span: Column) -> Column:
        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_bounds, idx + step).start < span.end, idx + step
            ).otherwise(idx)

        return F.aggregate(
            F.reverse(_doubling_steps(sorted_bounds)), F.lit(-1), advance
        )

    bounds = F.transform(
        other_spans,
        lambda other: F.struct(other.start.alias("start"), other.end.alias("end")),
    )
    return let(
        F.sort_array(bounds),
        lambda sorted_bounds: let(
            _prefix_scan(sorted_bounds.end, F.greatest),
            lambda max_ends: filter_spans(sorted_bounds, max_ends),
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element recomputation in array functions."""
    return F.transform(F.array(value), body)[0]


def _doubling_steps(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the size of the array."""
    bits = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
    return F.transform(bits, lambda bit: F.call_function("shiftleft", F.lit(1), bit))


def _prefix_scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima by stride doubling, since appending copies the array and takes quadratic time."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: merge(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        numbers, lambda values: F.aggregate(_doubling_steps(values), values, scan_step)
    )
