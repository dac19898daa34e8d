"""Test reports and audits against hand-computed results for small inputs that cover their boundary cases."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import to_multiset
from tests.shops import customer, day, loaded, order
from tillroll.plans.catalogue import discover_jobs

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))


def make_order_row(customer_id, amount, day_offset=0, **overrides) -> dict:
    return loaded(
        1,
        customer_id,
        amount,
        **{"order_date": None if day_offset is None else day(day_offset), **overrides}
    )


def make_customer_row(customer_id, day_offset, name="ada", **overrides) -> dict:
    return customer(customer_id, name, delivered_on=day(day_offset), **overrides)


# Job name -> (input tables, columns to compare, expected rows).
EXAMPLES = {
    "rfm_scores": (
        {
            "customer_orders": [
                make_order_row(1, "5", 0),
                make_order_row(1, "5", 9),
                make_order_row(2, "10", 9),
                make_order_row(3, None, 4),
                make_order_row(4, "9", None),
            ]
        },
        "customer_id recency_days order_days total_spend r_score f_score m_score",
        [(1, 0, 2, 10, 2, 4, 2), (2, 0, 1, 10, 2, 1, 2), (3, 5, 1, 0, 1, 1, 1)],
    ),
    "spend_concentration": (
        {
            "customer_orders": [
                make_order_row(1, "40"),
                make_order_row(2, "40"),
                make_order_row(3, "15"),
                make_order_row(4, "5"),
                make_order_row(5, "0"),
                make_order_row(None, "9"),
            ]
        },
        "customer_id place cumulative_spend cumulative_share tier",
        [
            (1, 1, 40, 0.4, "A"),
            (2, 2, 80, 0.8, "A"),
            (3, 3, 95, 0.95, "B"),
            (4, 4, 100, 1.0, "C"),
        ],
    ),
    "signup_cohort_retention": (
        {
            "customer_orders": [
                make_order_row(1, "1", 31, signup_date=day(30)),
                make_order_row(1, None, 0),
                make_order_row(2, "4", -1, signup_date=JAN),
                make_order_row(3, "8", 0),
            ]
        },
        "cohort_month months_since cohort_size n_buyers retention revenue",
        [(JAN, 0, 2, 1, 0.5, 0), (JAN, 1, 2, 1, 0.5, 1)],
    ),
    "monthly_customer_flows": (
        {
            "customer_orders": [
                make_order_row(1, "1", 0),
                make_order_row(1, "1", 31),
                make_order_row(2, "1", 0),
                make_order_row(2, None, 90),
            ]
        },
        "order_month n_new n_retained n_returned n_lapsed",
        [(JAN, 2, 0, 0, 0), (FEB, 0, 1, 0, 1), (MAR, 0, 0, 0, 1), (APR, 0, 0, 1, 0)],
    ),
    "monthly_top_customers": (
        {
            "customer_orders": [
                make_order_row(None, "5"),
                make_order_row(2, "5"),
                make_order_row(1, None),
                make_order_row(1, "3", 31),
                make_order_row(2, "-3", 31),
            ]
        },
        "order_month place customer_id total_spend share",
        [(JAN, 1, 2, 5, 0.5), (JAN, 2, None, 5, 0.5), (JAN, 3, 1, None, None)]
        + [(FEB, 1, 1, 3, None), (FEB, 2, 2, -3, None)],
    ),
    "top_customers_after_each_run": (
        {
            "customer_orders": [make_order_row(1, "10")],
            "order_feed": [
                order(2, 2),
                order(3, 2, "free", on=1),
                order(4, 2, "1", on=2),
            ],
        },
        "delivered_on place customer_id total_spend",
        [(day(n), *row) for n in (0, 1) for row in [(1, 1, 10), (2, 2, 10)]]
        + [(day(2), 1, 2, 11), (day(2), 2, 1, 10)],
    ),
    "customer_running_spend": (
        {
            "customer_orders": [
                make_order_row(1, "1", 0),
                make_order_row(1, "2", 89),
                make_order_row(1, None, 90),
                make_order_row(None, "4"),
            ]
        },
        "order_date day_spend spend_90d spend_to_date days_since_previous",
        [(day(0), 1, 1, 1, None), (day(89), 2, 3, 3, 89), (day(90), 0, 2, 3, 1)],
    ),
    "daily_revenue_trend": (
        {
            "customer_orders": [
                make_order_row(1, "1"),
                make_order_row(1, "1"),
                make_order_row(None, "4", 7),
                make_order_row(1, "8", None),
            ]
        },
        "order_date n_orders n_buyers revenue revenue_7d revenue_to_date",
        [
            (day(0), 2, 1, 2, 2, 2),
            *((day(n), 0, 0, 0, 2, 2) for n in range(1, 7)),
            (day(7), 1, 0, 4, 4, 6),
        ],
    ),
    "revenue_rollup": (
        {
            "customer_orders": [
                make_order_row(1, "2"),
                make_order_row(1, None, None, item=None),
            ]
        },
        "grain order_month item n_orders revenue n_buyers",
        [
            ("month_item", JAN, "bolt", 1, 2, 1),
            ("month", JAN, None, 1, 2, 1),
            ("item", None, "bolt", 1, 2, 1),
        ]
        + [(grain, None, None, 1, None, 1) for grain in ("month_item", "month", "item")]
        + [("all", None, None, 2, 2, 1)],
    ),
    "price_outliers": (
        {
            "customer_orders": [
                make_order_row(1, price)
                for price in ("0.99", "1.00", "10", "11", "100.00", "100.01")
            ]
        },
        "unit_price median_price direction",
        [(Decimal("0.99"), 10, "low"), (Decimal("100.01"), 10, "high")],
    ),
    "reconcile_feed_with_warehouse": (
        {
            "customer_orders": [loaded(n, order_date=JAN) for n in (1, 1, 2)]
            + [loaded(2, 1, "9", order_date=JAN)],
            "order_feed": [
                order(1, price="7"),
                order(1, price="9.995"),
                order(2),
                order(3),
                order(None),
            ],
        },
        "order_id status n_loaded loaded_amount",
        [(1, "equal", 2, 20), (2, "differs", 2, 19), (3, "absent", 0, None)],
    ),
    "unmatched_orders": (
        {
            "customer_feed": [customer(1), customer(2, signup="soon")],
            "customer_snapshots": [
                make_customer_row(2, 0),
                make_customer_row(3, 0, signup="soon"),
            ],
            "order_feed": [
                order(1, customer_id) for customer_id in (None, 1, 2, 3, 4, 4)
            ],
        },
        "customer_id reason n_orders total_amount",
        [
            (None, "no_id", 1, 10),
            (2, "bad_row", 1, 10),
            (3, "dropped", 1, 10),
            (4, "unknown", 2, 20),
        ],
    ),
    "customers_without_orders": (
        {
            "customer_feed": [
                customer(1),
                customer(2),
                customer(3),
                customer(3, signup="soon", email="NA"),
            ],
            "customer_orders": [make_order_row(1, None), make_order_row(None, "1")],
            "order_feed": [order(1, 2, "free")],
        },
        "customer_id email signup_date n_listed",
        [(3, None, None, 2)],
    ),
    "join_fanout_audit": (
        {
            "customer_feed": [customer(1, name) for name in ("ada", "ADA", None)]
            + [customer(2), customer(2, signup="soon")],
            "order_feed": [order(1), order(1), order(2, price="free")],
        },
        "customer_id n_listed n_names n_orders extra_rows extra_amount",
        [(1, 3, 2, 2, 4, 40)],
    ),
    "split_customer_totals": (
        {
            "customer_orders": [
                make_order_row(1, "1", customer_name="B"),
                make_order_row(1, "2"),
                make_order_row(1, "4", 5, customer_name=None),
            ]
            + [make_order_row(2, "1")]
        },
        "customer_id n_names latest_name total_spend largest_piece",
        [(1, 3, "B", 7, 4)],
    ),
    "orders_before_signup": (
        {
            "customer_feed": [
                customer(1, signup="2025-01-09"),
                customer(1, signup="2025-01-02T23:59:59"),
            ],
            "order_feed": [order(1, on=0), order(2, on=1), order(3, 2, on=0)],
        },
        "order_id signup_date days_early",
        [(1, day(1), 1)],
    ),
    "delivery_lateness": (
        {
            "order_feed": [
                order(1, order_date=day(-lag).isoformat()) for lag in range(-1, 19)
            ]
            + [order(2, on=1, order_date="soon")]
        },
        "delivered_on n_rows n_dated n_late median_lag p95_lag max_lag",
        [(day(0), 20, 20, 17, 8, 17, 18), (day(1), 1, 0, 0, None, None, None)],
    ),
    "profile_feed_columns": (
        {
            "customer_feed": [
                customer(1, name) for name in (None, "", "NA", " NA", "Na", "Na")
            ]
        },
        "column_name n_rows n_null n_marked n_distinct",
        [
            ("customer_name", 6, 1, 2, 2),
            *((name, 6, 0, 0, 1) for name in ("customer_id", "email", "signup_date")),
        ]
        + [
            (name, 0, 0, 0, 0)
            for name in (
                "order_id",
                "customer_id",
                "order_date",
                "item",
                "quantity",
                "unit_price",
            )
        ],
    ),
    "customer_versions": (
        {
            "customer_snapshots": [
                make_customer_row(1, 0),
                make_customer_row(1, 1, "ADA"),
                make_customer_row(2, 2),
                make_customer_row(1, 3),
                make_customer_row(2, 3, "bo"),
            ]
        },
        "customer_id version customer_name valid_from valid_to",
        [(1, 1, "Ada", day(0), day(2)), (1, 2, "Ada", day(3), None)]
        + [(2, 1, "Ada", day(2), day(3)), (2, 2, "Bo", day(3), None)],
    ),
    "customer_file_changes": (
        {
            "customer_snapshots": [
                make_customer_row(9, 0),
                make_customer_row(1, 1),
                make_customer_row(2, 1),
                make_customer_row(3, 1),
            ],
            "customer_feed": [
                customer(1, "ADA", "20200115"),
                customer(2, "bo"),
                customer(4, "cy"),
            ],
        },
        "customer_id change old_name new_name",
        [
            (2, "changed", "Ada", "Bo"),
            (3, "removed", "Ada", None),
            (4, "added", None, "Cy"),
        ],
    ),
    "delivery_health": (
        {
            "order_feed": [
                order(1, on=offset) for offset in (0, 0, 2, 2, 2, 2, *[3] * 7, 4)
            ]
            + [order(2, price="free", on=5)]
        },
        "delivered_on n_rows alert",
        [(day(0), 2, None), (day(1), 0, "missing"), (day(2), 4, None)]
        + [
            (day(3), 7, "many_rows"),
            (day(4), 1, "few_rows"),
            (day(5), 1, "many_bad_rows"),
        ],
    ),
    "order_corrections": (
        {
            "order_feed": [
                order(1),
                order(2),
                order(2),
                order(1, 2, "12", delivered_on=day(3)),
            ]
        },
        "order_id n_versions days_later changed_columns amount_change",
        [(1, 2, 3, "customer_id,unit_price,order_amount", 2)],
    ),
    "days_loaded_repeatedly": (
        {
            "customer_orders": [make_order_row(1, "1")] * 3
            + [make_order_row(customer_id, "2", 1) for customer_id in (1, 1, 2)]
            + [make_order_row(1, "4", 2)]
        },
        "order_date n_rows extra_rows extra_amount reloaded",
        [(day(0), 3, 2, 2, True), (day(1), 3, 1, 2, False)],
    ),
    "booked_amount_audit": (
        {
            "customer_orders": [
                make_order_row(1, "1", order_amount=Decimal(booked_amount))
                for booked_amount in ("1.00", "1.01", "1.02")
            ]
        },
        "order_month n_rows n_different n_unexplained rounding",
        [(JAN, 3, 2, 1, Decimal("0.01"))],
    ),
    "conformed_order_numbers": (
        {
            "order_feed": [
                order(1, 1, "0.125", quantity="3.0"),
                order(2, 1, "1e8"),
                order(3, 1, "NA", quantity="1.5"),
            ]
        },
        "quantity unit_price misfit",
        [(3, Decimal("0.13"), False), (1, None, True), (None, None, True)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, shop, name):
    tables, columns, expected = EXAMPLES[name]
    assert to_multiset(
        discover_jobs()[name](spark, shop(**tables)).select(*columns.split())
    ) == to_multiset(expected)
