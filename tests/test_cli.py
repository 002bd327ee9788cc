"""End-to-end CLI tests, from CSV import to models and live tables. The shop data is synthetic."""

from datetime import date

import pytest

from ordermill.cli import main
from tests.helpers import to_sorted_rows, read_stored_rows

ORDER_HEADER = "id,total_amount,created_at,customer_id"


@pytest.fixture
def exports(tmp_path):
    """Write CSVs for 120 customers and return the CLI arguments. The first 60 have two orders; the rest have one."""
    customers_csv = tmp_path / "customers.csv"
    orders_csv = tmp_path / "orders.csv"
    customers_csv.write_text(
        "customer_id,name\n" + "".join(f"{n},Customer {n}\n" for n in range(120))
    )
    lines = (f"{n},{100 + n},2024-01-{1 + n % 28:02},{n % 120}" for n in range(180))
    orders_csv.write_text("\n".join([ORDER_HEADER, *lines]))
    return ["--customers", str(customers_csv), "--orders", str(orders_csv)]


@pytest.fixture
def run(warehouse):
    return lambda command, *args: main([command, warehouse.root.path, *map(str, args)])


def test_import_dashboard_features_and_models(run, warehouse, exports, capsys):
    assert (
        run("import", *exports)
        == run("audit")
        == run("dashboard", "--min-orders", 2, "--start", "2024-01-01")
        == 0
    )
    assert read_stored_rows(warehouse, "dashboard_summary") == [(22740, 60, 120)]
    assert "Top customers" in capsys.readouterr().out

    assert (
        run("features")
        == run("evaluate", "--features", "total_orders")
        == run("score")
        == 0
    )
    assert [row[:3] for row in read_stored_rows(warehouse, "logistic_accuracy")] == [
        ("test", 18, 1.0),
        ("train", 84, 1.0),
        ("validation", 18, 1.0),
    ]
    assert [row[-1] for row in read_stored_rows(warehouse, "repeat_scores")] == [
        1
    ] * 60 + [0] * 60


def test_run_merge_and_backfill(run, warehouse, exports, tmp_path):
    assert run("run", *exports, "--run-id", "january") == 0
    (tmp_path / "late.csv").write_text(f"{ORDER_HEADER}\n500,150,2024-01-01,119\n")
    assert run("merge", "--orders", tmp_path / "late.csv") == 0
    assert to_sorted_rows(warehouse.customer_features.read())[-1] == (
        119,
        "Customer 119",
        2,
        369,
        1,
    )
    assert (
        run(
            "backfill",
            "--orders",
            tmp_path / "late.csv",
            "--start",
            "2024-01-01",
            "--end",
            "2024-01-31",
        )
        == 0
    )
    assert (
        warehouse.orders.read().count()
        == warehouse.customer_features.read().where("total_orders > 0").count()
        == 1
    )


def test_streams_and_uploads(run, warehouse, exports, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "1.csv").write_text(
        f"line_no,{ORDER_HEADER},note\n1,500,9000,2024-02-01,119,\n"
    )
    assert (
        run("import", *exports)
        == run("stream", "--inbox", inbox, "--follow", "outliers", "top-customers")
        == 0
    )
    assert read_stored_rows(warehouse, "outlier_alerts") == [
        (1, 500, 119, 9000, "high")
    ]
    assert read_stored_rows(warehouse, "live_top_customers") == [(119, 9000, 1)]
    (inbox / "2.csv").write_text(
        f"{ORDER_HEADER}\n501,10,2024-03-01,119\n0,1,2024-03-02,119\n"
    )
    assert (
        run("uploads", "--inbox", inbox)
        == run("compact")
        == run("dashboard", "--start", "2024-02-01")
        == 0
    )
    assert read_stored_rows(warehouse, "dashboard_summary") == [(9010, 1, 2)]
    assert read_stored_rows(warehouse, "dashboard_filter_bounds") == [
        (date(2024, 1, 1), date(2024, 3, 1), 9000, 2)
    ]


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "dashboard_top_customers",
                sample_dir,
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_user_errors_are_logged_and_exit_nonzero(run, caplog):
    assert (
        run("dashboard")
        == run("dashboard", "--start", "2024-02-01", "--end", "2024-01-01")
        == 1
    )
    assert "there is no table" in caplog.text and "is after the end date" in caplog.text
