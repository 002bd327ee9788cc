"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark's multiline reader processes each file in a single task, so this module splits the files as plain text instead.
Each line preserves, toggles or resets the quote state (inside or outside a quoted field), which lets a split compute
its record boundaries for both possible initial states, batch by batch during the scan. One summary row per split is
then enough to resolve each split's actual initial state and record offset.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import csv_text
from ordermill.operators.ranking import with_running_totals
from ordermill.schemas import to_ddl
from ordermill.session import materialize

MAX_BROADCAST_SPLITS = 200_000
_SPLIT_KEYS = ["file", "split"]
_QUOTE_STATE_SCHEMA = {
    "open_0": "BOOLEAN",
    "open_1": "BOOLEAN",
    "records_0": "BIGINT",
    "records_1": "BIGINT",
}


def read_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read text files into a ``value`` column, one row per line, preserving carriage returns."""
    return spark.read.text(path, lineSep="\n", **options)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records as ``record``, ``is_header`` (first record in its file) and ``record_no``.

    ``record_no`` numbers the non-header records by file path and position. Split boundaries depend on the executors
    available at the time, so the files are scanned only once.
    """
    lines = read_lines(spark, path).selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        r"value NOT IN ('', '\r') AS is_filled",
        *(
            f"{csv_text.leaves_quote_open('value', bool(state))} AS open_after_{state}"
            for state in (0, 1)
        ),
    )
    lines = materialize(_track_quote_state(lines))
    splits = materialize(_compute_split_offsets(lines))
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)

    numbered_lines = lines.join(splits, _SPLIT_KEYS).selectExpr(
        "value",
        "split",
        "place",
        "IF(begins_open, open_1, open_0) AS continues",
        "IF(continues, open_after_1, open_after_0) AS is_continued",
        "earlier_in_file + IF(begins_open, records_1, records_0) AS in_file",
        "earlier_files + in_file - 1 AS record_no",
    )
    single_line_records = numbered_lines.where(
        r"NOT continues AND NOT is_continued AND value NOT IN ('', '\r')"
    )
    multiline_records = (
        numbered_lines.where("continues OR is_continued")
        .groupBy("record_no", "in_file")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(split, place, value))).value, '\n') AS value"
            )
        )
    )
    return multiline_records.unionByName(
        single_line_records.select(multiline_records.columns)
    ).selectExpr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS record",
        "in_file = 1 AS is_header",
        "record_no",
    )


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Add per-split quote states (see ``_with_quote_states``) and running counts of record starts during the scan.

    A window function would shuffle all the text and sort entire splits in memory just to restore the scan order.
    """

    def add_state_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split = None
        for batch in batches:
            run_ends = {
                end
                for name in _SPLIT_KEYS
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise(sorted({0, *run_ends})):
                run = batch.slice(start, end - start)
                if (
                    split := [run[name][0].as_py() for name in _SPLIT_KEYS]
                ) != current_split:
                    current_split = split
                    is_open = np.array([[False], [True]])
                    offsets = np.zeros((2, 1), np.int64)
                after_0, after_1, non_empty = (
                    np.array(run[x])
                    for x in ("open_after_0", "open_after_1", "is_filled")
                )
                toggle_parity = np.logical_xor.accumulate(after_0 & ~after_1)
                last_reset = np.maximum.accumulate(
                    np.where(after_0 == after_1, np.arange(len(run)), -1)
                )
                open_after = (
                    np.where(
                        last_reset >= 0, (after_0 ^ toggle_parity)[last_reset], is_open
                    )
                    ^ toggle_parity
                )
                open_before = np.hstack([is_open, open_after[:, :-1]])
                counts = offsets + np.cumsum(~open_before & non_empty, axis=1)
                is_open = open_after[:, -1:]
                offsets = counts[:, -1:]
                yield pa.record_batch(
                    [*run.columns, *open_before, *counts],
                    [*run.schema.names, *_QUOTE_STATE_SCHEMA],
                )

    return lines.mapInArrow(
        add_state_columns, to_ddl(dict(lines.dtypes) | _QUOTE_STATE_SCHEMA)
    )


def _with_quote_states(
    transitions: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add ``open_0`` and ``open_1``: whether a quote is open before each row, for a closed or open initial state.

    ``open_after_0`` and ``open_after_1`` describe a single row's state transition in the same way. The state before a
    row is the one set by the last reset (or the initial state if there is none), inverted once per subsequent toggle.
    """
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        transitions.selectExpr(
            "*",
            f"count_if(open_after_0 AND NOT open_after_1) {window} % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"last(IF(open_after_0 = open_after_1, open_after_0 != flipped, NULL), true) {window} AS base",
        )
        .selectExpr(
            *transitions.columns,
            *(f"coalesce(base, {s} = 1) != flipped AS open_{s}" for s in (0, 1)),
        )
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, its record offset in its file and the data records in earlier files."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        *(
            F.expr(
                f"max_by(IF(open_{s}, open_after_1, open_after_0), place) AS open_after_{s}"
            )
            for s in (0, 1)
        ),
        *(F.expr(f"max(records_{s}) AS records_{s}") for s in (0, 1)),
    )
    splits = _with_quote_states(splits, "file", "split").selectExpr(
        "*", "IF(open_0, records_1, records_0) AS own"
    )
    splits = splits.selectExpr(
        "*", "sum(own) OVER (PARTITION BY file ORDER BY split) - own AS earlier_in_file"
    )
    file_running_count = "greatest(earlier_in_file + own - 1, 0)"
    count_exprs = {
        "overall": f"{file_running_count} - greatest(earlier_in_file - 1, 0)"
    }
    return with_running_totals(
        splits, [*map(F.asc, _SPLIT_KEYS)], count_exprs
    ).selectExpr(
        *_SPLIT_KEYS,
        "open_0 AS begins_open",
        "earlier_in_file",
        f"overall - {file_running_count} AS earlier_files",
    )
