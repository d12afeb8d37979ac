"""Order rules one by one, typing of silver rows, and reruns of earlier load dates, on made-up orders."""

from datetime import date
from decimal import Decimal

import pytest

from strata.operators import orders as O
from strata.operators.joins import join_as_of
from strata.operators.quality import split_by_quality
from strata.plans.orders import upsert_silver_batch

FIELDS = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts", "status", "updated_at"]
GOOD = dict(zip(FIELDS, ["K-17", "7", "lamp", "6", "19.95", "2024-05-11T23:30:00-02:00", " Shipped", "2024-05-12T08:00:00Z"]))


def _landed(spark, *changes, day=date(2024, 5, 13)):
    rows = [tuple((GOOD | change)[f] for f in FIELDS) + (day, "made-up.csv") for change in changes]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS) + ", load_date date, source_file string")


@pytest.mark.parametrize(
    "change,rule",
    [
        ({"order_id": "   "}, "order_id_present"),
        ({"customer_id": None}, "customer_id_present"),
        ({"quantity": "6\n"}, "quantity_is_integer"),
        ({"quantity": "0"}, "quantity_positive"),
        ({"unit_price": "19,95"}, "unit_price_numeric"),
        ({"unit_price": "-0.01"}, "unit_price_not_negative"),
        ({"order_ts": "2024-02-30"}, "order_ts_parseable"),
    ],
)
def test_each_rule_rejects_its_own_case(spark, change, rule):
    passing, failing = split_by_quality(O.dedupe_latest(_landed(spark, change)), O.ORDER_RULES)
    assert passing.count() == 0
    assert [r._reject_reason for r in failing.collect()] == [f"failed rule: {rule}"]


def test_unknown_status_passes_and_silver_is_typed(spark):
    passing, failing = split_by_quality(O.dedupe_latest(_landed(spark, {}, {"order_id": "K-18", "status": "lost"})), O.ORDER_RULES)
    assert failing.count() == 0
    row = O.conform_orders(passing).where("order_id = 'K-17'").first()
    assert (row.quantity, row.line_amount, row.status) == (6, Decimal("119.70"), "shipped")
    assert row.order_date == date(2024, 5, 12)  # the day in UTC


def test_running_an_earlier_date_again_keeps_later_versions(spark, scratch):
    days = {
        date(2024, 5, 13): [{"status": "placed"}, {"order_id": "K-20"}],
        date(2024, 5, 14): [{"status": "cancelled", "updated_at": "2024-05-14T01:00:00Z"}],
        date(2024, 5, 15): [{"order_id": "K-21"}],
    }

    def run(day):
        upsert_silver_batch(spark, _landed(spark, *days[day], day=day), f"{scratch}/silver", f"{scratch}/staging/{day}")
        silver = spark.read.parquet(f"{scratch}/silver")
        return sorted((r.order_id, r.status, str(r._load_date)) for r in silver.collect())

    for day in days:
        last = run(day)
    assert last == [("K-17", "cancelled", "2024-05-14"), ("K-20", "shipped", "2024-05-13"), ("K-21", "shipped", "2024-05-15")]
    for day in days:
        assert run(day) == last


def test_a_version_holds_from_its_first_day_to_the_day_before_the_next(spark):
    versions = spark.createDataFrame(
        [("7", date(2024, 2, 10), date(2024, 2, 20), "old"), ("7", date(2024, 2, 20), date(9999, 12, 31), "new")],
        "customer_id string, valid_from date, valid_to date, version string",
    )
    sales = spark.createDataFrame([("7", date(2024, 2, d)) for d in (9, 10, 19, 20)], "customer_id string, day date")
    found = {r.day.day: r.version for r in join_as_of(sales, versions, "customer_id", "day", ["version"]).collect()}
    assert found == {9: None, 10: "old", 19: "old", 20: "new"}
