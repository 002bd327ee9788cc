"""Feature drift between a model's training data and scoring data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import with_running_totals
from ordermill.schemas import create_small_df
from ordermill.session import materialize

_SIDES = ("training", "scoring")


def compute_feature_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's non-null count and mean per dataset, and the exact Kolmogorov-Smirnov ``distance``.

    Values are pre-aggregated before the shuffle, and both empirical CDFs are range-partitioned running totals, so
    no single task processes an entire feature. The distance is null if either side is empty.
    """
    stack_args = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in features)
    unpivot_expr = f"stack({len(features)}, {stack_args}) AS (feature, value)"
    values = training.selectExpr(unpivot_expr, "1 AS training", "0 AS scoring")
    values = values.union(scoring.selectExpr(unpivot_expr, "0", "1"))
    counts = materialize(
        values.dropna()
        .groupBy("feature", "value")
        .agg(*(F.sum(side).alias(side) for side in _SIDES))
    )
    totals = counts.groupBy("feature").agg(
        *(F.expr(f"sum({side}) AS {side}_rows") for side in _SIDES),
        *(
            F.expr(f"try_divide(sum({side} * value), sum({side})) AS {side}_mean")
            for side in _SIDES
        ),
    )
    offset_exprs = (
        f"sum({side}_rows) OVER (ORDER BY feature) - {side}_rows AS {side}_before"
        for side in _SIDES
    )
    running_totals = with_running_totals(
        counts, [F.asc("feature"), F.asc("value")], {f"{s}_so_far": s for s in _SIDES}
    )
    cdf_diff = " - ".join(
        f"try_divide({side}_so_far - {side}_before, {side}_rows)" for side in _SIDES
    )
    distances = (
        running_totals.join(
            F.broadcast(totals.selectExpr("*", *offset_exprs)), "feature"
        )
        .groupBy(*totals.columns)
        .agg(F.expr(f"max(abs({cdf_diff})) AS distance"))
    )
    features_df = create_small_df(
        training.sparkSession,
        [{"feature": name} for name in features],
        {"feature": "STRING"},
    )
    return features_df.join(distances, "feature", "left").fillna(
        0, [f"{side}_rows" for side in _SIDES]
    )
