"""Trade market jobs: silver and error tables, window metrics, dashboard datasets and health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import dashboard, trades
from strata.operators.dedupe import distinct_rows, duplicate_keys as _duplicate_keys
from strata.operators.profile import share_profile
from strata.operators.layout import cluster_by
from strata.session import ensure_utc, read_table, run_dir

DASHBOARD_DATES = ("2024-03-05", "2024-03-06")
DASHBOARD_SYMBOLS = ("NVQX", "ALRD")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "trade_events")


def trade_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades, one row per event id: the first delivery, with parsed time, normalised side, value.

    Stores the silver table and, beside it, the error table with every rejected row.
    """
    base = run_dir(spark, "trades")
    raw = _raw(spark, data_dir)
    trades.trade_errors(raw).write.parquet(f"{base}/errors")
    trades.silver_trades(raw).write.parquet(f"{base}/silver")
    return spark.read.parquet(f"{base}/silver")


def trade_error_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected landed trade row with the first failing quality reason code."""
    return trades.trade_errors(_raw(spark, data_dir))


def trade_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_error_load(spark, data_dir).groupBy("quality_reason").agg(
        F.count(F.lit(1)).alias("error_count")
    )


def symbol_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: per five-minute window and symbol, trade count and gross, buy and sell value."""
    return trades.window_metrics(trades.metric_trades(_raw(spark, data_dir))).select(*trades.GOLD_FIELDS)


def window_metrics_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sorted_windows(symbol_window_metrics(spark, data_dir))


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.market_totals(symbol_window_metrics(spark, data_dir))


def activity_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.activity_by_minute(symbol_window_metrics(spark, data_dir))


def window_symbol_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.window_symbol_table(symbol_window_metrics(spark, data_dir))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_facets(symbol_window_metrics(spark, data_dir), *DASHBOARD_DATES, DASHBOARD_SYMBOLS)


def top_symbols_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_symbols(symbol_window_metrics(spark, data_dir), "trade_count", "total_trades")


def top_symbols_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_symbols(symbol_window_metrics(spark, data_dir), "gross_value", "total_gross_value")


def buy_sell_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.buy_sell_union(symbol_window_metrics(spark, data_dir))


def dashboard_rollup_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored dashboard table with all levels of day, symbol and side."""
    path = run_dir(spark, "dashboard") + "/levels"
    fields = trades.PICK_ORDER[: trades.PICK_ORDER.index("account_id") + 1]
    dashboard.rollup(trades.first_deliveries(trades.valid_trades(_raw(spark, data_dir)), fields)).write.parquet(path)
    return spark.read.parquet(path)


def trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of valid deliveries before deduplication: counts, time range and total value."""
    valid = trades.valid_trades(_raw(spark, data_dir))
    return valid.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_id").alias("unique_events"),
        F.min("event_time").alias("earliest_event"),
        F.max("event_time").alias("latest_event"),
        F.sum("trade_value").alias("total_trade_value"),
    )


def trades_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = trades.metric_trades(_raw(spark, data_dir))
    return (
        silver.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("trade_value").alias("total_value"))
        .orderBy(F.col("total_value").desc(), F.col("symbol").asc_nulls_last())
    )


def trades_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = trades.metric_trades(_raw(spark, data_dir))
    return silver.groupBy("side").agg(
        F.count(F.lit(1)).alias("trade_count"), F.sum("trade_value").alias("total_value")
    )


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = trades.silver_trades(_raw(spark, data_dir))
    return silver.agg(
        F.sum(F.col("quantity") * F.col("price")).alias("expected_value"),
        F.sum("trade_value").alias("actual_value"),
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in bronze, silver and errors from one scan: silver is the count of distinct valid event ids."""
    tagged = trades.tag_trades(_raw(spark, data_dir))
    valid = F.col("quality_reason").isNull()
    counts = tagged.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count_distinct(F.when(valid, F.col("event_id"))).alias("silver"),
        F.count_if(~valid).alias("errors"),
    )
    return counts.unpivot([], ["bronze", "silver", "errors"], "layer", "rows")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _duplicate_keys(_raw(spark, data_dir), "event_id", "cnt")


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(_raw(spark, data_dir), trades.MESSAGE_FIELDS)


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_profile(_raw(spark, data_dir), "symbol", 10)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job returns, over the landed tables registered as views.
# Tests compare the Spark jobs with these statements.

_ISO_DATETIME = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"

# NaN is compared as text: over Parquet, DuckDB may answer isnan() from file statistics, which leave NaN out.
TAGGED_TRADES = f"""
tagged AS (
  SELECT *,
    upper(trim(side, ' ')) AS side_c,
    CASE WHEN regexp_full_match(event_ts, {_ISO_DATETIME})
      THEN try_cast(regexp_extract(event_ts, {_ISO_DATETIME}, 1) || ' ' || regexp_extract(event_ts, {_ISO_DATETIME}, 2)
             || coalesce(nullif(regexp_extract(event_ts, {_ISO_DATETIME}, 3), ''), ':00')
             || regexp_extract(event_ts, {_ISO_DATETIME}, 4)
             || replace(coalesce(nullif(regexp_extract(event_ts, {_ISO_DATETIME}, 5), ''), 'Z'), 'Z', '+00:00')
           AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS event_time,
    quantity * price AS trade_value
  FROM trade_events
),
reasoned AS (
  SELECT *,
    CASE
      WHEN event_id IS NULL OR regexp_replace(event_id, '\\s', '', 'g') = '' THEN 'MISSING_EVENT_ID'
      WHEN event_time IS NULL THEN 'INVALID_TIMESTAMP'
      WHEN side_c IS NULL OR side_c NOT IN ('BUY', 'SELL') THEN 'INVALID_SIDE'
      WHEN quantity IS NULL OR quantity::VARCHAR = 'nan' OR quantity <= 0 THEN 'INVALID_QUANTITY'
      WHEN price IS NULL OR price::VARCHAR = 'nan' OR price <= 0 THEN 'INVALID_PRICE'
    END AS quality_reason
  FROM tagged
),
valid AS (SELECT * FROM reasoned WHERE quality_reason IS NULL),
silver AS (
  SELECT event_id, event_time, trade_id, account_id, symbol, side_c AS side, quantity, price, trade_value,
         currency, event_type, landing_file, arrived_at
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, landing_file, event_time, symbol NULLS FIRST,
    side_c, trade_value, quantity, price, trade_id NULLS FIRST, account_id NULLS FIRST, currency NULLS FIRST,
    event_type NULLS FIRST) = 1
)"""

_GOLD = TAGGED_TRADES + """,
gold AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
         time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
         symbol,
         count(*) AS trade_count,
         sum(trade_value) AS gross_value,
         sum(CASE WHEN side = 'BUY' THEN trade_value ELSE 0 END) AS buy_value,
         sum(CASE WHEN side = 'SELL' THEN trade_value ELSE 0 END) AS sell_value
  FROM silver GROUP BY ALL
)"""

TRADE_SILVER_SQL = "WITH " + TAGGED_TRADES + " SELECT * FROM silver"

TRADE_ERRORS_SQL = "WITH " + TAGGED_TRADES + """
SELECT event_id, event_ts, trade_id, account_id, symbol, side, quantity, price, currency, event_type,
       landing_file, arrived_at, quality_reason
FROM reasoned WHERE quality_reason IS NOT NULL"""

TRADE_ERROR_COUNTS_SQL = "WITH " + TAGGED_TRADES + """
SELECT quality_reason, count(*) AS error_count FROM reasoned WHERE quality_reason IS NOT NULL GROUP BY 1"""

SYMBOL_WINDOW_METRICS_SQL = "WITH " + _GOLD + " SELECT * FROM gold"

DASHBOARD_ROLLUP_SQL = "WITH " + TAGGED_TRADES + """
SELECT CASE WHEN grouping(day, symbol, side) = 7 THEN 'total' ELSE concat_ws('+', CASE WHEN grouping(day) = 0 THEN 'day' END,
         CASE WHEN grouping(symbol) = 0 THEN 'symbol' END, CASE WHEN grouping(side) = 0 THEN 'side' END) END AS level,
       day, symbol, side, count(*) AS trade_count, count(DISTINCT account_id) AS accounts, sum(trade_value) AS gross_value
FROM (SELECT *, event_time::DATE AS day FROM silver) GROUP BY CUBE (day, symbol, side)"""

WINDOW_METRICS_SORTED_SQL = "WITH " + _GOLD + " SELECT * FROM gold ORDER BY window_start, symbol NULLS LAST"

MARKET_TOTALS_SQL = "WITH " + _GOLD + """
SELECT sum(trade_count)::BIGINT AS total_trades, sum(gross_value) AS gross_value, sum(buy_value) AS buy_value,
       sum(sell_value) AS sell_value FROM gold"""

ACTIVITY_BY_MINUTE_SQL = "WITH " + _GOLD + """
SELECT date_trunc('minute', window_start) AS minute, sum(gross_value) AS gross_value FROM gold GROUP BY 1"""

WINDOW_SYMBOL_TABLE_SQL = "WITH " + _GOLD + """
SELECT window_start, symbol, sum(trade_count)::BIGINT AS trade_count, sum(gross_value) AS gross_value,
       sum(buy_value) AS buy_value, sum(sell_value) AS sell_value
FROM gold GROUP BY 1, 2"""

FILTER_FACETS_SQL = "WITH " + _GOLD + """
SELECT 'symbol' AS facet, symbol AS value,
       count(*) FILTER (WHERE CAST(window_start AS DATE) BETWEEN DATE '2024-03-05' AND DATE '2024-03-06') AS matching_rows
FROM gold GROUP BY symbol
UNION ALL
SELECT 'date', strftime(CAST(window_start AS DATE), '%Y-%m-%d'),
       count(*) FILTER (WHERE symbol IN ('NVQX', 'ALRD'))
FROM gold GROUP BY 2"""

TOP_SYMBOLS_BY_COUNT_SQL = "WITH " + _GOLD + """
SELECT symbol, sum(trade_count)::BIGINT AS total_trades FROM gold GROUP BY symbol
ORDER BY total_trades DESC, symbol ASC NULLS LAST LIMIT 10"""

TOP_SYMBOLS_BY_VALUE_SQL = "WITH " + _GOLD + """
SELECT symbol, sum(gross_value) AS total_gross_value FROM gold GROUP BY symbol
ORDER BY total_gross_value DESC, symbol ASC NULLS LAST LIMIT 10"""

BUY_SELL_UNION_SQL = "WITH " + _GOLD + """
SELECT symbol, 'Buy' AS side_type, sum(buy_value) AS total_value FROM gold GROUP BY symbol
UNION ALL
SELECT symbol, 'Sell', sum(sell_value) FROM gold GROUP BY symbol"""

TRADE_SUMMARY_SQL = "WITH " + TAGGED_TRADES + """
SELECT count(*) AS total_events, count(DISTINCT event_id) AS unique_events, min(event_time) AS earliest_event,
       max(event_time) AS latest_event, sum(trade_value) AS total_trade_value FROM valid"""

TRADES_BY_SYMBOL_SQL = "WITH " + TAGGED_TRADES + """
SELECT symbol, count(*) AS trade_count, sum(trade_value) AS total_value FROM silver GROUP BY symbol
ORDER BY total_value DESC, symbol ASC NULLS LAST"""

TRADES_BY_SIDE_SQL = "WITH " + TAGGED_TRADES + """
SELECT side, count(*) AS trade_count, sum(trade_value) AS total_value FROM silver GROUP BY side"""

RECONCILE_VALUES_SQL = "WITH " + TAGGED_TRADES + """
SELECT sum(quantity * price) AS expected_value, sum(trade_value) AS actual_value FROM silver"""

LAYER_COUNTS_SQL = "WITH " + TAGGED_TRADES + """
SELECT 'bronze' AS layer, count(*) AS rows FROM trade_events
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'errors', count(*) FROM reasoned WHERE quality_reason IS NOT NULL"""

DUPLICATE_KEYS_SQL = """
SELECT event_id, count(*) AS cnt FROM trade_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

DROP_DUPLICATES_SQL = """
SELECT DISTINCT event_id, event_ts, trade_id, account_id, symbol, side, quantity, price, currency, event_type
FROM trade_events"""

KEY_SKEW_PROFILE_SQL = """
WITH c AS (SELECT symbol, count(*) AS rows FROM trade_events GROUP BY symbol),
t AS (SELECT count(*) AS total FROM trade_events)
SELECT symbol, rows, ((rows * 20000 + total) // (2 * total)) / 100.0 AS pct
FROM c, t ORDER BY rows DESC, symbol ASC NULLS LAST LIMIT 10"""


def cluster_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trades rewritten so each file holds a contiguous range of (symbol, event_time)."""
    path = run_dir(spark, "trade_layout") + "/silver"
    cluster_by(trades.silver_trades(_raw(spark, data_dir)), ["symbol", "event_time"], path)
    return spark.read.parquet(path).select(*trades.SILVER_FIELDS)
