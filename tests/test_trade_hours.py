"""Hourly trade loads: late and repeated trades, reruns, and the reference SQL."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from strata.operators import trades
from strata.operators.tables import split_by
from strata.plans import trade_hours
from tests.compare import _norm, assert_same

START = datetime(2025, 3, 3, 22, tzinfo=timezone.utc)


def _trade(number, event, arrival, side="BUY", price=2.0, symbol="AAA", file="f1"):
    """Made-up message; ``event`` and ``arrival`` are minutes after the start."""
    at = (START + timedelta(minutes=event)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (number, at, "t", "acc", symbol, side, 5.0, price, "EUR", "TRADE", file, START + timedelta(minutes=arrival))


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.drop("_processed_at").collect()), key=str)


def test_late_trades_restate_their_windows_and_reruns_change_nothing(spark, scratch):
    rows = [
        _trade("a", 1, 2), _trade("b", 2, 3, "SELL"), _trade("c", 3, 4, symbol=None), _trade("x", 1, 5, side="HOLD"),
        _trade("a", 1, 6, file="f2"),  # delivered again within the hour
        _trade("b", 2, 70, "SELL", file="f3"), _trade("d", 4, 65, price=3.0), _trade("e", 4, 66, symbol=None),  # again and late
        _trade("f", 119, 130), _trade("g", 121, 131), _trade("", 122, 132),  # across midnight
    ]
    landed = spark.createDataFrame(rows, trade_hours._LANDED)
    trade_hours.create_tables(spark, scratch)
    hours = [(START + timedelta(hours=n)).replace(tzinfo=None) for n in range(3)]
    for hour in hours:
        trade_hours.load_hour(spark, landed, scratch, hour)
        so_far = landed.where(landed["arrived_at"] < START + timedelta(hours=hours.index(hour) + 1))
        gold = trade_hours.stored(spark, scratch, "gold").select(*trades.GOLD_FIELDS)
        assert _rows(gold) == _rows(trades.window_metrics(trades.silver_trades(so_far)))
    log = [tuple(r)[1:] for r in trade_hours.load_log(spark, scratch).orderBy("arrival_hour").collect()]
    assert log == [(5, 1, 1, 3, 2, 0, 0.0), (3, 0, 1, 2, 0, 2, 25.0), (3, 1, 0, 2, 2, 0, 0.0)]
    before = {table: _rows(trade_hours.stored(spark, scratch, table)) for table in trade_hours.TABLES}
    for hour in (hours[0], hours[2], hours[1]):
        trade_hours.load_hour(spark, landed, scratch, hour)
    assert {table: _rows(trade_hours.stored(spark, scratch, table)) for table in trade_hours.TABLES} == before


def test_log_of_all_hours(spark, sf0001):
    assert_same(trade_hours.trade_hourly_load(spark, sf0001), sf0001, trade_hours.TRADE_HOURLY_LOAD_SQL)


def test_split_by_lets_several_tasks_read_one_value_alone(spark, scratch):
    rows = spark.range(20).select("id", (F.col("id") % 2).cast("int").alias("half"))
    stored = split_by(rows.coalesce(1), "half", f"{scratch}/rows", rows_per_file=5)
    assert stored.columns == ["id", "half"]
    one = stored.where("half = 1")
    assert sorted(r.id for r in one.collect()) == list(range(1, 20, 2))
    assert len(stored.inputFiles()) == 4
    assert "PartitionFilters: [isnotnull(half" in one._jdf.queryExecution().toString()


def test_ids_loaded_before_are_found_without_sorting_or_broadcasting_them(spark):
    before = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "event_id string")
    own = spark.createDataFrame([("b",), ("c",), (None,)], "event_id string")
    found = trade_hours.loaded_ids(before, own)
    assert {r.event_id for r in found.collect()} == {"b"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
