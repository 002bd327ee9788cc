"""Field mappings, parsers and target tables for the customer and order CSV exports."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from ordermill import schemas
from ordermill.functions.fields import parse_amount, parse_id, parse_name, parse_time
from ordermill.schemas import Schema


@dataclass(frozen=True)
class Field:
    """Mapping from a CSV header name to its target column and parser."""

    header: str
    column: str
    parse: Callable[[str], Column]


@dataclass(frozen=True, eq=False)
class Export:
    """Specification of a CSV export. ``key`` is the parsed column that identifies a row of ``table_name``."""

    name: str
    line_schema: Schema
    fields: tuple[Field, ...]
    key: str
    table_name: str
    table_schema: Schema

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def has_amounts(self) -> bool:
        return "total_amount" in self.columns

    def with_line_numbers(self) -> "Export":
        """Return a copy whose table schema includes ``line_no``, the source line number of each row."""
        return replace(self, table_schema={**self.table_schema, "line_no": "BIGINT"})


CUSTOMER_EXPORT = Export(
    name="customer_export",
    line_schema=schemas.CUSTOMER_LINES_SCHEMA,
    fields=(
        Field("customer_id", "customer_id", parse_id),
        Field("name", "customer_name", parse_name),
    ),
    key="customer_id",
    table_name="customers",
    table_schema=schemas.CUSTOMERS_SCHEMA,
)

ORDER_EXPORT = Export(
    name="order_export",
    line_schema=schemas.ORDER_LINES_SCHEMA,
    fields=(
        Field("id", "order_id", parse_id),
        Field("customer_id", "customer_id", parse_id),
        Field("total_amount", "total_amount", parse_amount),
        Field("created_at", "order_time", parse_time),
    ),
    key="order_id",
    table_name="orders",
    table_schema=schemas.ORDERS_SCHEMA,
)
