"""Embed small parameter tables as literals in a query plan."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schemas import Schema, to_ddl


def explode_literal_records(records: Sequence[Mapping], schema: Schema) -> Column:
    """Return a generator column that cross joins each row with a few dozen records, without a shuffle.

    The records are encoded as a single literal, so plans that differ only in the records reuse generated code.
    """
    return F.inline(
        F.from_json(
            F.lit(json.dumps(records, default=str)), f"ARRAY<STRUCT<{to_ddl(schema)}>>"
        )
    )
