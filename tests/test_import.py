"""Tests for importing CSV exports. The customers and corrupted fields are synthetic."""

import csv
import io
import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ordermill.errors import MissingColumnsError, StorageError, InvalidFieldsError
from ordermill.exports import CUSTOMER_EXPORT, ORDER_EXPORT
from ordermill.operators.filters import Filters, filter_orders
from ordermill.plans import end_to_end, importing
from ordermill.plans.features import prepare_features
from ordermill.schemas import CUSTOMER_LINES_SCHEMA
from ordermill.sources import csv_records
from ordermill.sources.csv_exports import read_export, write_export
from tests.datasets import NAMES
from tests.helpers import make_df, make_order, to_sorted_rows, read_stored_rows

CUSTOMERS_CSV = '''\
customer_id,name,unused
1,Alpha,x
2,Beta,x
2,Beta again,x
3,NA,x
4,"Delta, ""D""",x
,Nobody,x
'''
NEGATIVE_LINE = "4,-5,2024-01-09 00:00:00,2,negative\n"
ORDERS_CSV = f"""\
id,total_amount,created_at,customer_id,note
1,100,2024-01-01 09:00:00,1,Monday
2,100,2024-01-07 15:00:00,1,Sunday afternoon and a repeated price
3,200,2024-01-08 00:00:00,2,first row wins
3,999,2024-01-09 00:00:00,2,duplicate id
{NEGATIVE_LINE}4,300,2024-01-28 00:00:00,2.0,first valid row wins
5,,2024-01-10 00:00:00,1,null amount
6,50,2024-01-10 00:00:00,,null customer
7,0,2024-01-10 00:00:00,3,zero stays
8,150,2024-01-11 00:00:00,99,orphan
9,5000,2024-01-22 00:00:00,3,outlier
"""
MALFORMED_LINE = "12.5,-1,2024-01-22,abc,two bad fields\n"


@pytest.fixture
def exports(tmp_path):
    def write_csv_files(
        customers: str = CUSTOMERS_CSV, orders: str = ORDERS_CSV
    ) -> tuple[str, str]:
        (tmp_path / "customers.csv").write_bytes(customers.encode())
        (tmp_path / "orders.csv").write_bytes(orders.encode())
        return str(tmp_path / "customers.csv"), str(tmp_path / "orders.csv")

    return write_csv_files


def test_null_amounts_are_kept_unless_a_parseable_line_has_a_negative_amount(
    warehouse, exports
):
    importing.run_import(
        warehouse, *exports(orders=ORDERS_CSV.replace(NEGATIVE_LINE, MALFORMED_LINE))
    )
    assert make_order(5, None, "2024-01-10", 1) in to_sorted_rows(
        warehouse.orders.read()
    )


def test_invalid_lines_are_quarantined_and_reported(warehouse, exports, caplog):
    importing.run_import(warehouse, *exports(orders=ORDERS_CSV + MALFORMED_LINE))
    assert read_stored_rows(warehouse, "order_export_quarantine") == [
        (5, "negative_amount", "4", "2", "-5", "2024-01-09 00:00:00"),
        (7, "missing_amount", "5", "1", None, "2024-01-10 00:00:00"),
        (8, "missing_customer", "6", None, "50", "2024-01-10 00:00:00"),
        (12, "unreadable", "12.5", "abc", "-1", "2024-01-22"),
    ]
    assert "customer_export: name is missing on 1 lines" in caplog.text
    assert "order_export: customer_id is missing on 1 lines" in caplog.text


def test_import_handles_crlf_and_byte_order_mark(warehouse, exports):
    importing.run_import(
        warehouse,
        *exports(customers='\ufeffname,customer_id\r\nAsh,1\r\n"Oak, Elm",2\r\n'),
    )
    assert to_sorted_rows(warehouse.customers.read()) == [(1, "Ash"), (2, "Oak, Elm")]


def test_missing_columns_fail_import_before_any_write(warehouse, exports):
    with pytest.raises(MissingColumnsError, match="total_amount, created_at"):
        importing.run_import(
            warehouse, *exports(orders="id,customer_id,Total_Amount\n1,1,1\n")
        )
    assert not warehouse.customers.exists()


def test_header_mismatch_between_files_writes_neither_table(
    warehouse, exports, tmp_path
):
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "a.csv").write_text(
        "line_no,id,customer_id,total_amount,created_at\n1,1,2,3,2024-01-01\n"
    )
    (tmp_path / "parts" / "b.csv").write_text(
        "line_no,customer_id,id,total_amount,created_at\n2,1,2,3,2024-01-01\n"
    )
    with pytest.raises(StorageError):
        importing.run_import(warehouse, exports()[0], str(tmp_path / "parts"))
    assert not warehouse.customers.exists() and not warehouse.orders.exists()


def test_failed_write_raises_storage_error(warehouse, exports, tmp_path):
    (tmp_path / "warehouse").write_text("a file where the warehouse should be")
    with pytest.raises(StorageError, match="failed"):
        importing.run_import(warehouse, *exports())


def test_strict_import_fails_only_on_malformed_fields(warehouse, exports):
    with pytest.raises(InvalidFieldsError):
        importing.run_import(
            warehouse, *exports(orders=ORDERS_CSV + MALFORMED_LINE), strict=True
        )
    assert read_stored_rows(warehouse, "import_verdict") == [(False, 2)]
    assert not warehouse.customers.exists() and not warehouse.orders.exists()

    importing.run_import(warehouse, *exports(), strict=True)
    assert read_stored_rows(warehouse, "import_verdict") == [(True, 0)]
    assert warehouse.orders.read().count() == 7


def test_rerun_completes_import_interrupted_between_table_writes(
    warehouse, exports, stop_before_writing
):
    with stop_before_writing("orders"):
        importing.run_import(warehouse, *exports(), run_id="monday")
    assert warehouse.customers.exists() and not warehouse.orders.exists()
    importing.run_import(warehouse, *exports(), run_id="monday")
    assert (warehouse.customers.read().count(), warehouse.orders.read().count()) == (
        4,
        7,
    )


def test_pipeline_resumes_after_last_completed_stage(
    warehouse, exports, stop_before_writing, monkeypatch
):
    with stop_before_writing("repeat_predictions"):
        end_to_end.run_prediction_pipeline(warehouse, *exports(), run_id="monday")
    monkeypatch.delattr(end_to_end, "prepare_features")
    predictions = end_to_end.run_prediction_pipeline(
        warehouse, "no longer there", "no longer there", run_id="monday"
    )
    assert to_sorted_rows(predictions.select("split", "prediction")) == [
        ("test", None),
        ("train", None),
        ("train", None),
        ("validation", None),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        first + second
        for first in NAMES[:-1]
        for second in NAMES[:-1]
        if first and second is not None
    ]
    lines = make_df(
        spark,
        CUSTOMER_LINES_SCHEMA,
        *((line_no, text, text, text) for line_no, text in enumerate(texts)),
    )
    restored = read_export(
        spark, write_export(lines, str(tmp_path / "csv")), CUSTOMER_EXPORT
    )
    assert to_sorted_rows(restored) == [
        (line_no, text, text) for line_no, text in enumerate(texts)
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, session_settings):
    for filename, customer_ids in (
        ("a.csv", range(1, 701)),
        ("b.csv", range(701, 3001)),
    ):
        (tmp_path / filename).write_text(
            "name,customer_id\n" + "".join(f"n,{i}\n" for i in customer_ids)
        )
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = read_export(spark, str(tmp_path), CUSTOMER_EXPORT)
    assert to_sorted_rows(lines) == [(i, str(i), "n") for i in range(1, 3001)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_read_in_splits_matches_python_csv_reader(
    spark, tmp_path, session_settings, at_scale, line_end
):
    rng, buffer = random.Random(1), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["name", "address", "customer_id"])
    for customer_id in range(1500):
        name = "".join(
            rng.choices(['"', ",", "\r\n", "\n", "\\", "é", " "], k=rng.randrange(9))
        )
        writer.writerow([name, "", customer_id])
        buffer.write(
            rng.choice(["", "", line_end, f'5" nail,,{customer_id}{line_end}'])
        )
    writer.writerow(['a line longer than any split\r\n\r\n1,"2",3\n' * 200, "", 1])
    (tmp_path / "all.csv").write_bytes(f"\ufeff{buffer.getvalue()}".encode())

    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = read_export(spark, str(tmp_path / "all.csv"), CUSTOMER_EXPORT)
    _, *records = filter(None, csv.reader(io.StringIO(buffer.getvalue(), newline="")))
    assert to_sorted_rows(lines) == [
        (line_no, customer_id, name or None)
        for line_no, (name, _, customer_id) in enumerate(records, start=1)
    ]
    assert lines.selectExpr("spark_partition_id()").distinct().count() > 4


@pytest.mark.parametrize("split_bytes", ["700", "1000000"])
def test_quote_state_is_tracked_across_batches_without_sorting(
    spark, tmp_path, session_settings, capsys, split_bytes
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(['""', ",", "\r\n", "\n", "é"], k=rng.randrange(12)))
        for _ in range(600)
    ]
    records = [
        rng.choice([f'{i},"{text}"', f'5" nail,"{text}"', "plain"])
        for i, text in enumerate(texts)
    ]
    for file_no in range(3):
        (tmp_path / f"{file_no}.csv").write_bytes(
            "\r\n".join(["a,b", *records[200 * file_no : 200 * file_no + 200]]).encode()
        )
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    session_settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )

    with patch.object(
        csv_records, "materialize", wraps=csv_records.materialize
    ) as materialize_spy:
        result = csv_records.read_records(spark, str(tmp_path))
    assert to_sorted_rows(
        result.where("NOT is_header").select("record_no", "record")
    ) == list(enumerate(records, start=1))
    materialize_spy.call_args_list[0].args[0].explain()
    assert not re.search("Sort|Window|Exchange", capsys.readouterr().out)


def test_small_crlf_file_with_line_numbers_preserves_quoted_crlf_and_lf(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        b'line_no,customer_id,name,address\r\n7,1,"a\r\nb\nc",\r\n'
    )
    assert to_sorted_rows(read_export(spark, str(tmp_path), CUSTOMER_EXPORT)) == [
        (7, "1", "a\r\nb\nc")
    ]


def test_rerun_writes_feature_report_after_interruption(
    warehouse, exports, stop_before_writing
):
    with stop_before_writing("feature_report"):
        end_to_end.run_prediction_pipeline(warehouse, *exports(), run_id="monday")
    end_to_end.run_prediction_pipeline(warehouse, *exports(), run_id="monday")
    assert len(read_stored_rows(warehouse, "feature_report")) == 1


def test_failed_import_does_not_publish_quarantine_table(spark, warehouse):
    customers = make_df(spark, CUSTOMER_LINES_SCHEMA, (1, None, "no id", None))
    orders = make_df(spark, ORDER_EXPORT.line_schema, (1, "1")).withColumn(
        "id", F.expr("string(raise_error('lost'))")
    )
    with pytest.raises(StorageError):
        importing.load_exports(
            warehouse, {CUSTOMER_EXPORT: customers, ORDER_EXPORT: orders}
        )
    assert not warehouse.table("customer_export_quarantine", {}).exists()


def test_rejected_lines_preserve_all_fields(spark, warehouse):
    lines = make_df(
        spark,
        ORDER_EXPORT.line_schema,
        (8, "1.0", "6", None, "2", "again"),
        (3, "1", "5", "", "2", None),
    )
    importing.quarantine_dropped_lines(warehouse, {ORDER_EXPORT: lines})
    assert read_stored_rows(warehouse, "order_export_rejected") == [
        (8, "duplicate", 3, "1.0", "2", "6", None, "again")
    ]
