"""The nightly order job on made-up orders: every date's upsert, reruns of old dates, and stopped dates."""

from datetime import date
from decimal import Decimal

import pytest

from strata.operators.facts import FACT_COLUMNS
from strata.operators.tables import replace_rows_by_key
from strata.plans import customers as C
from strata.plans import daily
from strata.plans import orders as P
from tests.compare import _norm

ORDER = (
    "order_id string, customer_id string, product_id string, quantity string, unit_price string, order_ts string, status string, "
    "updated_at string, load_date date, source_file string"
)
CUSTOMER = (
    "customer_id string, full_name string, email string, city string, region string, segment string, updated_at string, "
    "batch_date date, source_file string"
)
DATES = [date(2025, 5, day) for day in (5, 6, 7, 8)]


def _order(number, day, quantity="1", status="placed", price="2.50", customer="c1"):
    return (number, customer, "p", quantity, price, f"2025-05-0{day}T10:00:00Z", status, f"2025-05-0{day}T11:00:00Z", date(2025, 5, day), "f")


@pytest.fixture()
def tables(spark):
    orders = [
        _order("a", 5), _order("b", 5, "2", customer="c2"), _order("b", 5, "2", customer="c2"), _order("x", 5, "none"), _order(" ", 5),
        _order("a", 6, "4", "shipped"), _order("b", 6, "2", "cancelled", "9.99", "c1"), _order("c", 6, customer=" c2 "),
        _order("y", 7, price="free"),  # no order passes on this date
        _order("a", 8, "4", "cancelled"), _order("b", 8, "3"), _order("d", 8, customer="c3"),
    ]
    weeks = [("c1", date(2025, 5, 5)), ("c2", date(2025, 5, 6)), ("c3", date(2025, 5, 9))]
    customers = [(c, "Name", "n@x.example", "Lund", "S", "", f"{day}T05:00:00Z", day, "f") for c, day in weeks]
    return spark.createDataFrame(orders, ORDER), spark.createDataFrame(customers, CUSTOMER)


def _rows(df, columns=None):
    kept = columns or [c for c in df.columns if c not in ("_loaded_at", "_processed_at", "_ingested_at", "_quarantined_at")]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*kept).collect()), key=str)


def test_each_upsert_is_logged_and_old_dates_can_run_again(spark, scratch, tables, monkeypatch):
    landed, batches = tables
    monkeypatch.setattr(P, "landed", lambda *_: landed)
    monkeypatch.setattr(C, "batches", lambda *_: batches)
    monkeypatch.setattr(daily, "run_dir", lambda *_: scratch)
    log = daily.daily_order_run_window(spark, "").orderBy("load_date").collect()
    assert [tuple(r) for r in log] == [
        (DATES[0], 2, 0, 2, 0, 1, Decimal("7.50")), (DATES[1], 1, 2, 3, 1, 1, Decimal("32.48")),
        (DATES[2], 0, 0, 3, 1, 1, Decimal("32.48")), (DATES[3], 1, 2, 4, 1, 2, Decimal("22.50")),
    ]
    before = {table: _rows(daily.stored(spark, scratch, table)) for table in daily.TABLES}
    fact, silver = _rows(daily.fact(spark, scratch)), _rows(daily.silver(spark, scratch))
    assert [r[FACT_COLUMNS.index("quantity")] for r in sorted(fact, key=lambda r: r[3])] == [4, 3, 1, 1]
    for day in (DATES[0], DATES[2]):  # every order of the first date has changed since
        daily.run_date(spark, scratch, landed, batches, day)
    assert {table: _rows(daily.stored(spark, scratch, table)) for table in daily.TABLES} == before
    assert (_rows(daily.fact(spark, scratch)), _rows(daily.silver(spark, scratch))) == (fact, silver)


def test_stopped_date_runs_again_from_its_start(spark, scratch, tables, monkeypatch):
    landed, batches = tables
    daily.create_tables(spark, scratch)
    daily.run_date(spark, scratch, landed, batches, DATES[0])
    with monkeypatch.context() as broken:
        broken.setattr(daily.FX, "fact_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.run_date(spark, scratch, landed, batches, DATES[1])
    daily.run_date(spark, scratch, landed, batches, DATES[1])
    expected = C.upserted_fact(landed.where("load_date < '2025-05-07'"), C.dimension_from(batches.where("batch_date < '2025-05-07'")))
    columns = [c for c in FACT_COLUMNS if c not in ("customer_key", "_loaded_at")]
    assert _rows(daily.fact(spark, scratch), columns) == _rows(expected, columns)


def test_two_rows_for_one_order_and_date_are_refused(spark):
    changes = spark.createDataFrame([(1, 1, "c", "a", 1, None, None, False, DATES[0])] * 2, daily.TABLES["fact"])
    with pytest.raises(Exception, match="several source rows"):
        daily.FX.merged_changes(changes).collect()


def test_upsert_rewrites_only_touched_partitions_and_clears_emptied(spark, tmp_path):
    target = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1, "2024-01-01"), ("b", 2, "2024-01-02")], "k string, v int, d string")
    replace_rows_by_key(spark, target, first, "k", "d", str(tmp_path / "s1"))
    # key b moves to another partition, emptying 2024-01-02
    moved = spark.createDataFrame([("b", 3, "2024-01-03")], "k string, v int, d string")
    for batch in (moved, moved.limit(0)):  # an empty batch changes nothing
        replace_rows_by_key(spark, target, batch, "k", "d", str(tmp_path / "s2"))
    got = sorted((r.k, r.v, str(r.d)) for r in spark.read.parquet(target).select("k", "v", "d").collect())
    assert got == [("a", 1, "2024-01-01"), ("b", 3, "2024-01-03")]


def test_each_date_reads_its_own_orders_alone(spark, scratch, tables, monkeypatch):
    given = []
    monkeypatch.setattr(daily, "run_date", lambda _spark, _base, landed, _batches, day: given.append(landed.where(landed["load_date"] == day)))
    for _ in range(2):  # a stopped run starts again below the same folder
        assert daily.run_dates(spark, *tables, scratch) == DATES
    assert [rows.count() for rows in given] == [5, 3, 1, 3] * 2
    assert all("PartitionFilters: [isnotnull(load_date" in rows._jdf.queryExecution().toString() for rows in given)
