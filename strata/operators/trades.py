"""Trade messages: conforming, validation with reason codes, deduplication and window metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import is_blank_ws, parse_iso_timestamp

MESSAGE_FIELDS = [
    "event_id", "event_ts", "trade_id", "account_id", "symbol",
    "side", "quantity", "price", "currency", "event_type",
]
LANDED_FIELDS = MESSAGE_FIELDS + ["landing_file", "arrived_at"]
SILVER_FIELDS = [
    "event_id", "event_time", "trade_id", "account_id", "symbol", "side", "quantity", "price",
    "trade_value", "currency", "event_type", "landing_file", "arrived_at", "_processed_at",
]
# Among copies of an event the least one by these fields is kept: first arrival, then file. Copies normally share all
# other fields; where they don't, those make reruns agree. Metrics take the leading fields alone and see the same copy.
PICK_ORDER = [
    "arrived_at", "landing_file", "event_time", "symbol", "side", "trade_value",
    "quantity", "price", "trade_id", "account_id", "currency", "event_type",
]
METRIC_FIELDS = PICK_ORDER[:6]
GOLD_FIELDS = ["window_start", "window_end", "symbol", "trade_count", "gross_value", "buy_value", "sell_value"]

# quality reason codes, in the order the checks are applied
REASON_CODES = ["MISSING_EVENT_ID", "INVALID_TIMESTAMP", "INVALID_SIDE", "INVALID_QUANTITY", "INVALID_PRICE"]
VALID_SIDES = ["BUY", "SELL"]


def conform_trades(df: DataFrame) -> DataFrame:
    """Side trimmed and upper-cased, ``event_time`` parsed from ISO text, ``trade_value = quantity * price``."""
    return df.withColumns({
        "side": F.upper(F.trim(F.col("side"))),
        "event_time": parse_iso_timestamp("event_ts", require_time=True),
        "trade_value": F.col("quantity") * F.col("price"),
    })


def _bad_amount(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) <= 0)


def quality_reason(raw_side: str = "side") -> Column:
    """First failing check for a conformed trade row, NULL when the row is valid.

    Expects ``event_time`` and a conformed side. NaN quantities and prices are rejected explicitly because
    NaN compares greater than every number in Spark.
    """
    side = F.col(raw_side)
    return (
        F.when(is_blank_ws("event_id"), F.lit("MISSING_EVENT_ID"))
        .when(F.col("event_time").isNull(), F.lit("INVALID_TIMESTAMP"))
        .when(side.isNull() | ~side.isin(*VALID_SIDES), F.lit("INVALID_SIDE"))
        .when(_bad_amount("quantity"), F.lit("INVALID_QUANTITY"))
        .when(_bad_amount("price"), F.lit("INVALID_PRICE"))
    )


def tag_trades(raw: DataFrame) -> DataFrame:
    """Conformed trades plus ``quality_reason``; the landed side is kept as ``_raw_side``."""
    tagged = conform_trades(raw.withColumn("_raw_side", F.col("side")))
    return tagged.withColumn("quality_reason", quality_reason())


def valid_trades(raw: DataFrame) -> DataFrame:
    """Every valid delivery (redeliveries included), conformed."""
    return tag_trades(raw).where(F.col("quality_reason").isNull())


def trade_errors(raw: DataFrame) -> DataFrame:
    """Every rejected landed row, as landed, with its first failing ``quality_reason``."""
    tagged = tag_trades(raw).where(F.col("quality_reason").isNotNull())
    return tagged.withColumn("side", F.col("_raw_side")).select(*LANDED_FIELDS, "quality_reason")


def first_deliveries(valid: DataFrame, fields: list[str] = PICK_ORDER) -> DataFrame:
    """One row per ``event_id``: the copy that arrived first, with the leading ``fields`` of ``PICK_ORDER``.

    The least row is kept, so rows travel once and not again as a sort key.
    """
    return valid.groupBy("event_id").agg(F.min(F.struct(*fields)).alias("_row")).select("event_id", "_row.*")


def silver_trades(raw: DataFrame) -> DataFrame:
    """Valid trades, one per ``event_id``: the copy that arrived first (ties by landing file)."""
    first = first_deliveries(valid_trades(raw))
    return first.withColumn("_processed_at", F.current_timestamp()).select(*SILVER_FIELDS)


def metric_trades(raw: DataFrame) -> DataFrame:
    """Silver trades with only the fields that metrics need."""
    return first_deliveries(valid_trades(raw), METRIC_FIELDS)


def window_metrics(silver: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Per tumbling event-time window (aligned to 00:00 UTC) and symbol: count and gross, buy, sell value."""
    value = F.col("trade_value")
    agg = silver.groupBy(F.window("event_time", duration).alias("window"), F.col("symbol")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(value).alias("gross_value"),
        F.sum(F.when(F.col("side") == "BUY", value).otherwise(F.lit(0.0))).alias("buy_value"),
        F.sum(F.when(F.col("side") == "SELL", value).otherwise(F.lit(0.0))).alias("sell_value"),
    )
    return flatten_window(agg)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )
