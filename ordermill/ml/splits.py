"""Deterministic train/validation/test splits and cross-validation folds with exact sizes.

Rows are assigned by comparing them with a few boundary values, without a global sort or row numbering.
Assignment therefore needs no shuffle and does not depend on row order, partitioning or retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.errors import UntrainableError
from ordermill.operators.quantiles import RankIndex

FEATURES = ("total_orders", "total_revenue")
LABEL = "repeat_customer"
SEED = 42
MIN_ROWS = 100
TRAIN_PERCENT = 70
TRAIN_CONDITION = "split = 'train'"
FOLD_COUNT = 5


def label_counts() -> tuple[Column, Column]:
    """Return aggregate expressions that count a group's ``negatives`` and ``positives``."""
    return F.expr(f"count_if({LABEL} = 0) AS negatives"), F.expr(
        f"count_if({LABEL} = 1) AS positives"
    )


def require_enough_rows(row_count: int, min_rows: int = MIN_ROWS) -> None:
    """Raise if there are too few rows to train on."""
    if row_count < min_rows:
        raise UntrainableError(
            f"training needs at least {min_rows} rows, but there are {row_count}"
        )


def with_split(df: DataFrame, seed: int = SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    """Add a random, unstratified ``split`` column: 70% 'train', 15% 'validation' and 15% 'test'.

    Rows are ranked by a seeded hash of the unique customer_id. The hash is collision-free on a single BIGINT,
    so there are no ties and the sizes are exact.
    """
    hash_expr = f"xxhash64({seed}, customer_id)"
    index = RankIndex(df, hash_expr)
    total = index.size()
    require_enough_rows(total, min_rows)
    train_size = total * TRAIN_PERCENT // 100
    validation_start, test_start = (
        index.values_at([train_size, train_size + (total - train_size) // 2])
        if total
        else (0, 0)
    )
    return df.selectExpr(
        "*",
        f"CASE WHEN {hash_expr} < {validation_start}L THEN 'train' "
        f"WHEN {hash_expr} < {test_start}L THEN 'validation' ELSE 'test' END AS split",
    )


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds: ``rows`` with a ``fold`` column, the fold ``numbers`` and fold ``sizes`` by label."""

    rows: DataFrame
    numbers: range
    sizes: Mapping[int, Sequence[int]]

    @property
    def row_count(self) -> int:
        return sum(map(sum, self.sizes.values()))

    def require_full(self) -> "Folds":
        """Raise if there are too few rows in total or any fold is missing a label."""
        require_enough_rows(self.row_count)
        if not all(map(all, self.sizes.values())):
            raise UntrainableError(
                f"cross-validation needs at least {len(self.numbers)} rows of each label"
            )
        return self


def build_stratified_folds(df: DataFrame, num_folds: int = FOLD_COUNT) -> Folds:
    """Split each label's rows into contiguous customer_id ranges of nearly equal size, larger folds first."""
    index = RankIndex(df, "customer_id", group=LABEL)
    sizes = {}
    for label in (0, 1):
        base_size, remainder = divmod(index.size(label), num_folds)
        sizes[label] = [base_size + (i < remainder) for i in range(num_folds)]
    start_ranks = {
        label: [rank for rank in accumulate(sizes[label]) if rank < index.size(label)]
        for label in sizes
    }
    fold_exprs = {
        label: " + ".join(
            [
                "1",
                *(f"CAST(customer_id >= {first_id}L AS INT)" for first_id in first_ids),
            ]
        )
        for label, first_ids in index.values_by_group(start_ranks).items()
    }
    return Folds(
        df.selectExpr(
            "*", f"IF({LABEL} = 0, {fold_exprs[0]}, {fold_exprs[1]}) AS fold"
        ),
        range(1, num_folds + 1),
        sizes,
    )
