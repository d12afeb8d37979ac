"""Order pipeline steps: bronze lineage, latest-version deduplication, quality rules and silver conforming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import is_decimal_text, is_int_text, parse_iso_timestamp
from strata.functions.text import is_non_positive_int_text
from strata.operators.dedupe import keep_latest_per_key
from strata.operators.quality import WARNING, Rule

LANDED_FIELDS = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts", "status", "updated_at"]
LANDED_COLUMNS = LANDED_FIELDS + ["load_date", "source_file"]
BRONZE_COLUMNS = LANDED_FIELDS + ["_batch_id", "_load_date", "_ingested_at", "_source_file"]
SILVER_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "line_amount", "order_ts", "order_date",
    "status", "updated_at", "_load_date", "_processed_at",
]
KNOWN_STATUSES = ["placed", "shipped", "delivered", "cancelled"]
MONEY = "decimal(18,2)"

# Rules in precedence order; the first blocking rule a row fails is its reject reason.
ORDER_RULES = [
    Rule("order_id_present", lambda: F.col("order_id").isNotNull() & (F.trim("order_id") != "")),
    Rule("customer_id_present", lambda: F.col("customer_id").isNotNull()),
    Rule("quantity_is_integer", lambda: is_int_text("quantity")),
    Rule("quantity_positive", lambda: is_int_text("quantity") & (F.col("quantity").try_cast("int") > 0)),
    Rule("unit_price_numeric", lambda: is_decimal_text("unit_price")),
    Rule("unit_price_not_negative",
         lambda: is_decimal_text("unit_price") & (F.col("unit_price").try_cast("double") >= 0)),
    Rule("order_ts_parseable", lambda: parse_iso_timestamp("order_ts").isNotNull()),
    Rule("status_known", lambda: F.col("status").isin(*KNOWN_STATUSES), severity=WARNING),
]


def to_bronze(landed: DataFrame, batch_id: Column, ingested_at: Column | None = None) -> DataFrame:
    """Landed rows exactly as landed, plus lineage: batch id, load date, ingestion time and source file."""
    return landed.select(
        *LANDED_FIELDS,
        batch_id.cast("string").alias("_batch_id"),
        F.col("load_date").alias("_load_date"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("_ingested_at"),
        F.col("source_file").alias("_source_file"),
    )


def blank_order_id() -> Column:
    t = F.trim(F.col("order_id"))
    return t.isNull() | (t == "")


def dedupe_latest(df: DataFrame, date_col: str = "load_date") -> DataFrame:
    """One row per (load date, trimmed order id): the latest by parsed ``updated_at``.

    Ties go to the greatest raw ``order_ts``, quantity, unit_price, status, customer_id, product_id and
    order_id (code-point order, NULL last), then source file. Rows with a blank id are each kept, so that
    every one of them reaches quarantine.
    """
    order = [parse_iso_timestamp("updated_at")] + [F.col(c) for c in (
        "order_ts", "quantity", "unit_price", "status", "customer_id", "product_id", "order_id")]
    if "source_file" in df.columns:
        order.append(F.col("source_file"))
    elif "_source_file" in df.columns:
        order.append(F.col("_source_file"))
    keyed = df.withColumn("_order_key", F.trim(F.col("order_id")))
    grouped = keyed.where(~blank_order_id())
    latest = keep_latest_per_key(grouped, [date_col, "_order_key"], order).drop("_order_key")
    blanks = df.where(blank_order_id())
    return latest.unionByName(blanks)


def find_bad_rows(df: DataFrame) -> DataFrame:
    """Rows missing a required field or carrying a non-positive integer quantity (quick inspection)."""
    missing = F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("quantity").isNull() | \
        F.col("unit_price").isNull()
    return df.where(missing | is_non_positive_int_text("quantity"))


def conform_orders(df: DataFrame, date_col: str = "load_date", processed_at: Column | None = None) -> DataFrame:
    """Typed silver columns: trimmed ids, int quantity, money as decimal(18,2) rounded half up, UTC dates."""
    unit_price = F.col("unit_price").try_cast(MONEY)
    quantity = F.col("quantity").try_cast("int")
    order_ts = parse_iso_timestamp("order_ts")
    return df.select(
        F.trim("order_id").alias("order_id"),
        F.trim("customer_id").alias("customer_id"),
        F.trim("product_id").alias("product_id"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        (unit_price * quantity).try_cast(MONEY).alias("line_amount"),
        order_ts.alias("order_ts"),
        F.to_date(order_ts).alias("order_date"),
        F.lower(F.trim("status")).alias("status"),
        parse_iso_timestamp("updated_at").alias("updated_at"),
        F.col(date_col).alias("_load_date"),
        (processed_at if processed_at is not None else F.current_timestamp()).alias("_processed_at"),
    )


def latest_passing_per_order(passing_conformed: DataFrame) -> DataFrame:
    """Across load dates, each order's row from its latest load date (what date-ordered upserts leave)."""
    return keep_latest_per_key(passing_conformed, ["order_id"], [F.col("_load_date")])
