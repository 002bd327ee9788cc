"""Test dataset generators. All names and malformed fields are synthetic."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.sources.tables import INPUT_TABLES

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
}
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
HOT_CUSTOMER = 7

NAMES = [
    "Ash",
    "ash",
    " Ash ",
    "",
    " ",
    None,
    "NA",
    "na",
    " NA",
    "Zoë",
    "Zoe\u0308",
    'Oak, "Elm"',
    '"',
    '""',
    "\\",
    'end\\"',
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\r",
    "\n",
    "#first",
    "\ufeffmark",
    "nul\0byte",
    "\t",
    "🌵" * 255,
]
EDGE_CASE_IDS = [
    None,
    "",
    "NULL",
    "Null",
    " ",
    "17.5",
    "17.",
    ".0",
    "1e3",
    "0x11",
    "١٧",
    "17\n",
    "\t17",
    "1 7",
    "--1",
    "-0",
    "+017.000",
    " 17 ",
    str(HIGHEST_ID),
    str(HIGHEST_ID + 1),
    str(LOWEST_ID),
    f"{LOWEST_ID - 1}.0",
    "0" * 50 + "9",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "nan",
    "NAN",
    "inf",
    "1,5",
    "$5",
    ".5",
    "5.",
    "1e2",
    "-0.004",
    "-0.005",
    "0.005",
    "2.675",
    "+0",
    " 12.5 ",
    "-3",
    "9999999999999999.994",
    "9999999999999999.995",
    "1" + "0" * 40,
    "1." + "4" * 60,
    "5\n",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "soon",
    "2024-02-29",
    "2023-02-29",
    "2024-13-01",
    "2024-6-1",
    "2024",
    "0000-01-01",
    "2024-06-02 23:59:59.999999",
    "2024-06-03T00:00:00",
    "2024-06-03 24:00:00",
    "2024-06-03 23:59:60",
    "2024-06-03 10:00",
    "2024-06-03 10:00:00.1234567",
    "2024-06-03 10:00:00Z",
    "2024-06-03  10:00:00",
    " 2024-07-31 23:00:00 ",
    "2024-03-10 02:30:00",
    "1969-12-28 12:00:00",
    "2024-06-03 10:00:00.",
]
EDGE_CASE_FILES = [
    "",
    "\ufeff",
    "\n\r\n",
    "id,customer_id,total_amount,created_at",
    "ID,customer_id, total_amount,created_at\n1,2,3,2024-01-01\n",
    '\ufeff\r\n"id","customer_id","total_amount","created_at"\r\n\r\n9001,1,2,\r\n \r\n""\r\n,\r\n9002,1,3',
    "id,id,customer_id,total_amount,created_at\n9003,9004,1,2,2024-01-01,surplus,\n9005\n",
    'note,id,customer_id,total_amount,created_at\n"a\n\n""b"",\\",9006,"1","2.50",""\n5" disk,9007,1,2,NA\n',
    'id,customer_id,total_amount,created_at,note\n9008,1,2,2024-01-01,"'
    + '"",\n' * 20_000
    + '"\n9009,1,"2""",\n',
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the input tables as Parquet files with small row groups. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        columns = list(zip(*tables.get(name, []))) or [()] * len(schema)
        arrays = [
            pa.array(values, ARROW_TYPES[sql_type])
            for values, sql_type in zip(columns, schema.values())
        ]
        pq.write_table(
            pa.table(arrays, names=list(schema)),
            data_dir / f"{name}.parquet",
            row_group_size=100,
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate small tables with nulls, ties, duplicates, extreme values and malformed text, in random row order."""
    rng = random.Random(5)
    tables = {
        "stored_customers": [
            (i, rng.choice(NAMES)) for i in (LOWEST_ID, HIGHEST_ID, *range(-2, 130))
        ],
        "stored_orders": _make_stored_orders(rng),
        "labelled_customers": labelled_rows(403),
        "dashboard_settings": _make_dashboard_settings(rng),
        "customer_export": [
            (
                3 * line - 50,
                _random_id_text(rng, rng.randrange(200)),
                rng.choice([*NAMES, "x" * 256]),
                rng.choice(NAMES),
            )
            for line in range(500)
        ],
        "order_export": [
            (7 * line - 50, *_make_order_fields(rng, line // 8)) for line in range(1200)
        ],
        "order_files": [
            (5 * i - 10, "branch/orders.csv", text)
            for i, text in enumerate(
                [
                    *(_make_order_file(rng) for _ in range(30)),
                    *EDGE_CASE_FILES,
                    EDGE_CASE_FILES[-1],
                ]
            )
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def labelled_rows(count: int, noise: float = 0.1, seed: int = 1) -> list[tuple]:
    """Generate long-tailed features with many ties. The label is "more than one order", flipped on some rows."""
    rng = random.Random(seed)
    rows = []
    for customer_id in [
        LOWEST_ID,
        HIGHEST_ID,
        *rng.sample(range(-1000, 100_000), count - 2),
    ]:
        orders = int(rng.paretovariate(1.0) - 0.6)
        revenue = float(orders * rng.choice([500, 1000, 1500, rng.randrange(4000)]))
        rows.append(
            (
                customer_id,
                orders,
                revenue,
                int((orders > 1) != (orders < 5 and rng.random() < noise)),
            )
        )
    return rows


def _random_customer_id(rng: random.Random, upper_bound: int) -> int:
    return HOT_CUSTOMER if rng.random() < 1 / 3 else rng.randrange(-2, upper_bound)


def _make_stored_orders(rng: random.Random) -> list[tuple]:
    amounts = [
        None,
        "0",
        "-20.50",
        "-9000",
        "499.99",
        "500",
        "500",
        "1000",
        "1000",
        "99999999.99",
        "100000000",
    ]
    edge_dates = [
        None,
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 7, 1),
    ]
    dates = [
        *edge_dates,
        *(date(2022, 10, 1) + timedelta(rng.randrange(680)) for _ in range(60)),
    ]
    orders = []
    for order_id in (LOWEST_ID, HIGHEST_ID, *range(-5, 700)):
        amount = (
            rng.choice(amounts)
            if rng.random() < 0.4
            else f"{rng.randrange(300_000) / 100:.2f}"
        )
        orders.append(
            (
                order_id,
                amount and Decimal(amount),
                rng.choice(dates),
                _random_customer_id(rng, 150),
            )
        )
    return [
        *orders,
        (None, Decimal("700"), date(2023, 6, 4), HOT_CUSTOMER),
        (5000, Decimal("9999999999999999.99"), date(2023, 6, 5), HIGHEST_ID),
        (5001, Decimal("9999999999999999.99"), date(2023, 6, 5), HIGHEST_ID),
        (5002, None, None, LOWEST_ID),
    ]


def _make_dashboard_settings(rng: random.Random) -> list[tuple]:
    """Generate enough dashboard settings to require more than one scan."""
    settings = [
        (-1, date(1, 1, 1), date(9999, 12, 31), LOWEST_ID, 0),
        (-2, date(2030, 1, 1), date(2030, 1, 1), 0, 1),
    ]
    for setting_id in range(68):
        start = date(2022, 9, 1) + timedelta(rng.randrange(700))
        end = start + timedelta(rng.choice([-30, 0, 6, 90, 400]))
        settings.append(
            (
                setting_id,
                start,
                end,
                rng.choice([-100, 0, 500, HIGHEST_ID]),
                rng.choice([-1, 0, 1, 2, 5]),
            )
        )
    return settings


def _random_id_text(rng: random.Random, id_value: int) -> str | None:
    formats = ["{}", "{}", "{}.0", " {:+}", "{:05} "]
    return (
        rng.choice(EDGE_CASE_IDS)
        if rng.random() < 0.12
        else rng.choice(formats).format(id_value)
    )


def _make_order_fields(rng: random.Random, day_offset: int) -> tuple:
    created_date = date(2024, 5, 1) + timedelta(
        day_offset - rng.choice([0, 0, 0, 3, 7, 40])
    )
    return (
        _random_id_text(rng, rng.randrange(500, 2000)),
        rng.choice(
            EDGE_CASE_AMOUNTS
            if rng.random() < 0.15
            else ["500", "1000.00", f"{rng.random() * 9000:.3f}"]
        ),
        (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.12
            else f"{created_date} {rng.randrange(24):02}:30:00"
        ),
        _random_id_text(rng, _random_customer_id(rng, 260)),
        rng.choice(NAMES),
    )


def _make_order_file(rng: random.Random) -> str:
    column_indices = rng.sample(range(5), rng.choice([4, 5, 5, 5]))
    records = [("id", "total_amount", "created_at", "customer_id", "note")]
    records += [
        _make_order_fields(rng, day_offset) for day_offset in range(rng.randrange(25))
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([record[i] for i in column_indices] for record in records)
    return buffer.getvalue()
