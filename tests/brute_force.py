"""Single-machine reference implementations of the jobs, written for clarity rather than speed."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import numpy as np
import pandas as pd

from ordermill.functions.fields import MISSING_MARKERS

REQUIRED_COLUMNS = ("id", "customer_id", "total_amount", "created_at")
FEATURES = ["total_orders", "total_revenue"]


def read_id(text):
    number = _parse_decimal(text)
    return (
        int(number)
        if number is not None and number == int(number) and -(2**63) <= number < 2**63
        else None
    )


def read_amount(text):
    if (number := _parse_decimal(text)) is None:
        return None
    amount = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return amount if abs(amount) < 10**16 else None


def read_time(text):
    if not re.fullmatch(
        r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)? *",
        text or "",
        re.ASCII,
    ):
        return None
    try:
        return datetime.fromisoformat(text.strip())
    except ValueError:
        return None


def _parse_decimal(text):
    return (
        Decimal(text)
        if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text or "", re.ASCII)
        else None
    )


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def parse_order_records(files: list[tuple]) -> list[tuple]:
    """Parse files with all required columns to (file_id, record_no, order_id, customer_id, amount, time, parseable)."""
    rows = []
    for file_id, text in sorted(files):
        header, *records = parse_csv_records(text) or [[]]
        if set(REQUIRED_COLUMNS) <= set(header):
            for record_no, record in enumerate(records, start=1):
                fields = [
                    (record + [""] * len(header))[header.index(name)]
                    for name in REQUIRED_COLUMNS
                ]
                values = [
                    parse(text)
                    for parse, text in zip(
                        (read_id, read_id, read_amount, read_time), fields
                    )
                ]
                parseable = all(
                    value is not None or text in MISSING_MARKERS
                    for value, text in zip(values, fields)
                )
                rows.append((file_id, record_no, *values, parseable))
    return rows


def compute_quartiles(amounts: list) -> tuple[Fraction, Fraction]:
    ordered = sorted(map(Fraction, amounts))

    def interpolate_quantile(quantile: Fraction) -> Fraction:
        index, fraction = divmod(quantile * (len(ordered) - 1), 1)
        return ordered[index] + fraction * (
            ordered[min(index + 1, len(ordered) - 1)] - ordered[index]
        )

    return interpolate_quantile(Fraction(1, 4)), interpolate_quantile(Fraction(3, 4))


def with_folds(labelled_df: pd.DataFrame) -> pd.DataFrame:
    df = labelled_df.sort_values("customer_id", ignore_index=True).assign(fold=0)
    for _, class_df in df.groupby("repeat_customer"):
        for fold, indices in enumerate(
            np.array_split(class_df.index.to_numpy(), 5), start=1
        ):
            df.loc[indices, "fold"] = fold
    return df


class ReferenceLogisticModel:
    """L2-regularized logistic regression, fitted on unaggregated rows with damped Newton steps from zero weights."""

    def __init__(self, df: pd.DataFrame, features=FEATURES, c: float = 1.0):
        self.features = list(features)
        x = self._matrix(df)
        y = df.repeat_customer.to_numpy()
        penalty = np.diag([1 / c] * len(self.features) + [0])
        self.weights = np.zeros(x.shape[1])
        for _ in range(150):
            p = self.probability(df)
            gradient = x.T @ (p - y) + penalty @ self.weights
            self.weights -= 0.4 * np.linalg.solve(
                x.T * (p * (1 - p)) @ x + penalty, gradient
            )

    def probability(self, df: pd.DataFrame) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._matrix(df) @ self.weights))

    def accuracy(self, df: pd.DataFrame) -> float:
        return float(((self.probability(df) > 0.5) == df.repeat_customer).mean())

    def _matrix(self, df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [*(df[name].to_numpy(float) for name in self.features), np.ones(len(df))]
        )
