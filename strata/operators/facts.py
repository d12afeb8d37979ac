"""Sales fact: orders resolved to the customer version valid on their order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import join_as_of

FACT_COLUMNS = [
    "order_date_key", "customer_key", "customer_id", "order_id", "quantity", "unit_price", "line_amount",
    "is_cancelled", "_loaded_at",
]
UPDATED_ON_MATCH = ["is_cancelled", "quantity", "line_amount", "_loaded_at"]


def build_fact(silver: DataFrame, dimension: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One fact row per silver order; ``customer_key`` is NULL when no version covers the order date."""
    resolved = join_as_of(silver, dimension, "customer_id", "order_date", ["customer_key"])
    return resolved.select(
        F.date_format("order_date", "yyyyMMdd").cast("int").alias("order_date_key"),
        "customer_key", "customer_id", "order_id", "quantity", "unit_price", "line_amount",
        F.coalesce(F.col("status") == "cancelled", F.lit(False)).alias("is_cancelled"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("_loaded_at"),
    )


def fact_changes(conformed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows with the load date that brings them: what each date inserts or updates."""
    dates = conformed.select("order_id", "_load_date", "customer_id", "order_date", "quantity", "unit_price", "line_amount", "status")
    found = join_as_of(dates, dimension, "customer_id", "order_date", ["customer_key"])
    return found.select(
        F.date_format("order_date", "yyyyMMdd").cast("int").alias("order_date_key"),
        "customer_key", "customer_id", "order_id", "quantity", "unit_price", "line_amount",
        F.coalesce(F.col("status") == "cancelled", F.lit(False)).alias("is_cancelled"), "_load_date",
    )


def merged_changes(changes: DataFrame) -> DataFrame:
    """The fact after upserting ``fact_changes`` in date order.

    An order keeps the date key, customer and price of its first load date; its last one gives cancellation, quantity
    and amount. Raises an error when a load date has two rows for one order.
    """
    fixed = F.struct("order_date_key", "customer_key", "customer_id", "unit_price")
    latest = F.struct("is_cancelled", "quantity", "line_amount")
    merged = changes.groupBy("order_id").agg(
        F.min_by(fixed, F.col("_load_date")).alias("first"), F.max_by(latest, F.col("_load_date")).alias("last"),
        F.count("*").alias("rows"), F.size(F.collect_set("_load_date")).alias("dates"),
    )
    twice = F.raise_error(F.concat(F.lit("several source rows match one target row: order "), F.col("order_id")))
    quantity = F.when(F.col("rows") == F.col("dates"), F.col("last.quantity")).otherwise(twice.cast("int"))
    return merged.select(
        "first.order_date_key", "first.customer_key", "first.customer_id", "order_id", quantity.alias("quantity"),
        "first.unit_price", "last.line_amount", "last.is_cancelled", F.current_timestamp().alias("_loaded_at"),
    )


def upsert_log(changes: DataFrame) -> DataFrame:
    """What the upsert of each load date did, and the state of the fact after it, from ``fact_changes`` of all dates."""
    earlier = Window.partitionBy("order_id").orderBy("_load_date")
    before = F.lag(F.struct("is_cancelled", "line_amount")).over(earlier)
    steps = changes.withColumn("before", before).groupBy("_load_date").agg(
        F.count_if(F.col("before").isNull()).alias("inserted_orders"),
        F.count_if(F.col("before").isNotNull()).alias("updated_orders"),
        F.sum(F.col("is_cancelled").cast("long") - F.coalesce(F.col("before.is_cancelled").cast("long"), F.lit(0))).alias("cancelled"),
        F.count_if(F.col("before").isNull() & F.col("customer_key").isNull()).alias("unresolved"),
        F.sum(F.coalesce("line_amount", F.lit(0)) - F.coalesce("before.line_amount", F.lit(0))).alias("amount"),
    )
    so_far = Window.orderBy("_load_date").rowsBetween(Window.unboundedPreceding, 0)  # a row per load date
    return steps.select(
        "_load_date", "inserted_orders", "updated_orders", F.sum("inserted_orders").over(so_far).alias("fact_rows"),
        F.sum("cancelled").over(so_far).alias("cancelled_orders"), F.sum("unresolved").over(so_far).alias("unresolved_orders"),
        F.sum("amount").over(so_far).cast("decimal(28,2)").alias("fact_amount"),
    )


def rowcount_check(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver rows, fact rows, distinct fact orders and facts without a resolved customer version.

    Both inputs are tagged and stacked, so one aggregation pass gives all four counts.
    """
    s = silver.select(F.lit(True).alias("_silver"), F.lit(None).cast("string").alias("order_id"),
                      F.lit(None).cast("bigint").alias("customer_key"))
    f = fact.select(F.lit(False).alias("_silver"), "order_id", "customer_key")
    is_fact = ~F.col("_silver")
    return s.unionByName(f).agg(
        F.count_if(F.col("_silver")).alias("silver_rows"),
        F.count_if(is_fact).alias("fact_rows"),
        F.count_distinct(F.when(is_fact, F.col("order_id"))).alias("distinct_fact_orders"),
        F.count_if(is_fact & F.col("customer_key").isNull()).alias("unresolved_rows"),
    )


def join_current(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Facts joined to current versions on the surrogate key (inner)."""
    cur = dimension.where(F.col("is_current")).select("customer_key", "customer_id", "city", "region", "segment")
    joined = fact.select("order_id", "order_date_key", "line_amount", "customer_key").join(cur, "customer_key")
    return joined.select("order_id", "order_date_key", "line_amount", "customer_key", "customer_id", "city", "region",
                         "segment")


def regional_sales(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Monthly orders and sales per region, as it was on the order date and as it is now.

    Cancelled orders are left out; every other order counts once on each side. Orders without a customer version
    count under a NULL region. Orders are summed per pair of regions before the two sides part, so only a few rows
    are counted twice.
    """
    then = dimension.select("customer_key", F.col("region").alias("_then"))
    now = dimension.where("is_current").select("customer_id", F.col("region").alias("_now"))
    pairs = (
        fact.where(~F.col("is_cancelled"))
        .join(then, "customer_key", "left")
        .join(now, "customer_id", "left")
        .groupBy(F.trunc(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"), "month").alias("month"), "_then", "_now")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("line_amount").alias("amount"))
    )
    sides = pairs.select(
        "month", "n", "amount",
        F.explode(F.array(
            F.struct(F.col("_then").alias("region"), F.lit(True).alias("then")),
            F.struct(F.col("_now").alias("region"), F.lit(False).alias("then")),
        )).alias("side"),
    )

    def total(value: str, then: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side.then") == then, F.col(value))), F.lit(0))

    return sides.groupBy("month", F.col("side.region").alias("region")).agg(
        total("n", True).alias("orders_then"), total("amount", True).cast("decimal(28,2)").alias("sales_then"),
        total("n", False).alias("orders_now"), total("amount", False).cast("decimal(28,2)").alias("sales_now"),
    )
