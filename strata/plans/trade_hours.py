"""Trades loaded hour by hour into stored tables, with gold windows restated where late trades touch them.

Below one folder lie ``bronze``, ``errors``, ``silver`` and ``changes`` (what each hour adds to each window and symbol),
split by the hour of arrival, and ``gold``, split by day. An hour writes its own parts anew and then sums the changes of
the days that its trades fall on. So it may be loaded again at any time. Of what was loaded before, a load reads the
event ids and the changes of those days.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import trades
from strata.operators.tables import split_by, write_partitions
from strata.plans.trades import TAGGED_TRADES
from strata.session import ensure_utc, filtered_joins, read_table, run_dir

HOUR = "arrival_hour"
MEASURES = ["trade_count", "gross_value", "buy_value", "sell_value"]
_LANDED = (
    "event_id string, event_ts string, trade_id string, account_id string, symbol string, side string, quantity double, "
    "price double, currency string, event_type string, landing_file string, arrived_at timestamp"
)
#: Stored columns of each table, the ones it is split by last.
TABLES = {
    "bronze": f"{_LANDED}, {HOUR} timestamp",
    "errors": f"{_LANDED}, quality_reason string, {HOUR} timestamp",
    "silver": "event_id string, event_time timestamp, trade_id string, account_id string, symbol string, side string, "
    "quantity double, price double, trade_value double, currency string, event_type string, landing_file string, "
    f"arrived_at timestamp, _processed_at timestamp, {HOUR} timestamp",
    "changes": "window_start timestamp, window_end timestamp, symbol string, trade_count bigint, gross_value double, "
    f"buy_value double, sell_value double, {HOUR} timestamp, event_date date",
    "gold": "window_start timestamp, window_end timestamp, symbol string, trade_count bigint, gross_value double, "
    "buy_value double, sell_value double, event_date date",
}


class UnbalancedHourError(RuntimeError):
    """The rows of an hour are not all accounted for."""


def stored(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One of ``TABLES`` below ``base``, which ``create_tables`` has made."""
    return spark.read.schema(TABLES[table]).parquet(f"{base}/{table}")


def create_tables(spark: SparkSession, base: str) -> None:
    """Write all tables without rows, where they don't exist yet."""
    for table, schema in TABLES.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{base}/{table}")


def loaded_ids(before: DataFrame, own: DataFrame) -> DataFrame:
    """The event ids of ``own`` that are in ``before``, which may be far larger: only the former are hashed, none are sorted."""
    return before.select("event_id").join(own.select("event_id").hint("shuffle_hash"), "event_id", "left_semi")


def _replace(rows: DataFrame, base: str, table: str, *split_by: str) -> int:
    """Write the parts of a table that ``rows`` fill, and count them on the way."""
    seen = Observation()
    write_partitions(rows.observe(seen, F.count("*").alias("rows")), f"{base}/{table}", split_by, rebalance=False)
    return seen.get["rows"]


def load_hour(spark: SparkSession, landed: DataFrame, base: str, hour: datetime, days_back: int | None = None) -> None:
    """Load the rows of ``landed`` that arrived within ``hour``; earlier hours must be loaded.

    Trades are looked for among all loaded before, or only among those that arrived up to ``days_back`` days ago, where
    copies are known to come no later. Raises ``UnbalancedHourError`` before gold changes if rows are neither rejected,
    nor kept, nor repeats of kept ones.
    """
    start = F.lit(hour)
    arrival, day = F.date_trunc("hour", "arrived_at"), F.to_date("event_time")
    arrived = (F.col("arrived_at") >= start) & (F.col("arrived_at") < F.lit(hour + timedelta(hours=1)))
    n_landed = _replace(landed.where(arrived).select(*trades.LANDED_FIELDS, arrival.alias(HOUR)), base, "bronze", HOUR)
    own = stored(spark, base, "bronze").where(F.col(HOUR) == start).drop(HOUR)
    n_errors = _replace(trades.trade_errors(own).withColumn(HOUR, arrival), base, "errors", HOUR)
    valid = Observation()
    new = trades.first_deliveries(trades.valid_trades(own).observe(valid, F.count("*").alias("rows")))
    before = stored(spark, base, "silver").where(F.col(HOUR) < start)
    if days_back is not None:
        before = before.where(F.col(HOUR) >= F.lit(hour - timedelta(days=days_back)))
    new = new.join(loaded_ids(before, own), "event_id", "left_anti").withColumn("_processed_at", F.current_timestamp())
    with filtered_joins(spark):
        n_silver = _replace(new.select(*trades.SILVER_FIELDS, arrival.alias(HOUR)), base, "silver", HOUR)
    if n_landed != n_errors + valid.get["rows"] or n_silver > valid.get["rows"]:
        raise UnbalancedHourError(f"{hour}: {n_landed} landed, {n_errors} rejected, {valid.get['rows']} valid, {n_silver} new")
    silver = stored(spark, base, "silver").where(F.col(HOUR) == start)
    changes = trades.window_metrics(silver).withColumns({HOUR: F.lit(hour), "event_date": F.to_date("window_start")})
    _replace(changes, base, "changes", HOUR, "event_date")
    changes = stored(spark, base, "changes")
    touched = changes.where(F.col(HOUR) == start).select("event_date").distinct()
    restated = (
        changes.join(touched, "event_date", "left_semi").groupBy("window_start", "window_end", "symbol", "event_date")
        .agg(*[F.sum(c).alias(c) for c in MEASURES])
    )
    _replace(restated, base, "gold", "event_date")


def load_log(spark: SparkSession, base: str) -> DataFrame:
    """What each loaded hour brought: rows by table, repeats, and gold rows that it added or restated."""
    def rows(table: str, name: str) -> DataFrame:
        return stored(spark, base, table).groupBy(HOUR).agg(F.count("*").alias(name))

    changes = stored(spark, base, "changes")
    firsts = changes.groupBy("window_start", "symbol").agg(F.min(HOUR).alias("first"))
    same = changes["symbol"].eqNullSafe(firsts["symbol"]) & (changes["window_start"] == firsts["window_start"])
    late = F.col(HOUR) > F.col("first")
    windows = changes.join(firsts, same).groupBy(HOUR).agg(
        F.count_if(~late).alias("new_windows"), F.count_if(late).alias("restated_windows"),
        F.sum(F.when(late, F.col("gross_value")).otherwise(0.0)).alias("restated_value"),
    )
    found = rows("bronze", "bronze_rows").join(rows("errors", "error_rows"), HOUR, "left").join(rows("silver", "silver_rows"), HOUR, "left")
    return found.join(windows, HOUR, "left").na.fill(0).select(
        HOUR, "bronze_rows", "error_rows", (F.col("bronze_rows") - F.col("error_rows") - F.col("silver_rows")).alias("repeated_rows"),
        "silver_rows", "new_windows", "restated_windows", "restated_value",
    )


def trade_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trades hour by hour, the last hour twice, and report what each hour brought."""
    ensure_utc(spark)
    base = run_dir(spark, "trade_hours")
    create_tables(spark, base)
    landed = read_table(spark, data_dir, "trade_events").withColumn(HOUR, F.date_trunc("hour", "arrived_at"))
    landed = split_by(landed, HOUR, f"{base}/landed")
    hours = sorted(r[0] for r in landed.select(HOUR).distinct().collect())
    for hour in [*hours, *hours[-1:]]:
        load_hour(spark, landed.where(F.col(HOUR) == F.lit(hour)), base, hour)
    return load_log(spark, base)


#: Reference SQL (DuckDB) over the landed table.
TRADE_HOURLY_LOAD_SQL = "WITH " + TAGGED_TRADES + """,
landed AS (
  SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS bronze_rows, count(quality_reason) AS error_rows
  FROM reasoned GROUP BY 1
),
changes AS (
  SELECT date_trunc('hour', arrived_at) AS arrival_hour, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, symbol,
         count(*) AS n, sum(trade_value) AS amount
  FROM silver GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start, symbol ORDER BY arrival_hour) > 1 AS late FROM changes),
windows AS (
  SELECT arrival_hour, sum(n)::BIGINT AS silver_rows, count(*) FILTER (NOT late) AS new_windows,
         count(*) FILTER (late) AS restated_windows, coalesce(sum(amount) FILTER (late), 0) AS restated_value
  FROM ranked GROUP BY 1
)
SELECT arrival_hour, bronze_rows, error_rows, bronze_rows - error_rows - coalesce(silver_rows, 0) AS repeated_rows,
       coalesce(silver_rows, 0) AS silver_rows, coalesce(new_windows, 0) AS new_windows,
       coalesce(restated_windows, 0) AS restated_windows, coalesce(restated_value, 0) AS restated_value
FROM landed LEFT JOIN windows USING (arrival_hour)"""
