"""Tests that order ingestion and dashboard refreshes avoid unnecessary work. The orders are synthetic."""

from unittest.mock import patch

import pytest

from ordermill import schemas
from ordermill.operators import filters
from tests.helpers import make_df, make_order, to_sorted_rows

UPLOAD_CSV_TEMPLATE = "id,customer_id,total_amount,created_at\n{},1,5,\n"


@pytest.mark.parametrize("min_orders, shown", [(0, [1, 2, 2, 3, 4]), (1, [1, 2, 2, 4])])
def test_min_orders_up_to_one_counts_only_customers_with_a_null_order_id(
    spark, min_orders, shown
):
    id_pairs = [(10, 1), (11, 2), (None, 2), (None, 3), (12, 4), (13, 5)]
    orders = make_df(
        spark,
        schemas.ORDERS_SCHEMA,
        *(
            make_order(order_id, 5, "2024-01-01", customer_id)
            for order_id, customer_id in id_pairs
        )
    )
    customers = make_df(
        spark,
        schemas.CUSTOMERS_SCHEMA,
        *((customer_id, None) for customer_id in range(1, 5))
    )
    with patch.object(
        filters, "_order_counts", wraps=filters._order_counts
    ) as order_counts_spy:
        filtered = filters.filter_orders(
            orders, customers, filters.Filters(min_orders=min_orders)
        )
    assert to_sorted_rows(filtered.select("customer_id")) == [
        (customer_id,) for customer_id in shown
    ]
    assert to_sorted_rows(order_counts_spy.call_args.args[0].select("customer_id")) == [
        (2,),
        (2,),
        (3,),
    ]
