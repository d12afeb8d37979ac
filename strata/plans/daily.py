"""The nightly order job: bronze, silver and quarantine, dimension, fact upsert and reconciliation, date by date.

Every table is split by load date, and a date only ever writes its own parts. Silver and fact hold what each date
changes, and are merged when they are read. So an upsert costs no more than the date's own rows, a date stopped after any
step is run again from its first one, and running an old date again can't undo what later ones brought.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators import facts as FX
from strata.operators import orders as O
from strata.operators.tables import split_by
from strata.plans import customers as C
from strata.plans import orders as P
from strata.session import filtered_joins, run_dir

_ROW = ", ".join(f"{c} string" for c in O.LANDED_FIELDS)
#: Stored columns of each table.
TABLES = {
    "bronze": f"{_ROW}, _batch_id string, _ingested_at timestamp, _source_file string, _load_date date",
    "quarantine": f"{_ROW}, _batch_id string, _source_file string, _reject_reason string, _quarantined_at timestamp, _load_date date",
    "silver": "order_id string, customer_id string, product_id string, quantity int, unit_price decimal(18,2), "
    "line_amount decimal(18,2), order_ts timestamp, order_date date, status string, updated_at timestamp, "
    "_processed_at timestamp, _load_date date",
    "fact": "order_date_key int, customer_key bigint, customer_id string, order_id string, quantity int, "
    "unit_price decimal(18,2), line_amount decimal(18,2), is_cancelled boolean, _load_date date",
}


class UnequalFactError(RuntimeError):
    """The fact built date by date differs from the one built in one pass."""


def create_tables(spark: SparkSession, base: str) -> None:
    """Write all tables without rows, where they don't exist yet."""
    for table, schema in TABLES.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{base}/{table}")


def stored(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One of ``TABLES`` below ``base``, as stored."""
    return spark.read.schema(TABLES[table]).parquet(f"{base}/{table}")


def silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver orders: the latest passing version of each."""
    return O.latest_passing_per_order(stored(spark, base, "silver")).select(*O.SILVER_COLUMNS)


def fact(spark: SparkSession, base: str) -> DataFrame:
    """The sales fact after the upserts of all loaded dates."""
    return FX.merged_changes(stored(spark, base, "fact")).select(*FX.FACT_COLUMNS)


def _replace(rows: DataFrame, base: str, table: str, day: date) -> int:
    """Replace the rows of a date, also by none, and count them on the way."""
    seen = Observation()
    columns = [c for c in StructType.fromDDL(TABLES[table]).names if c != "_load_date"]
    rows.select(*columns).observe(seen, F.count("*").alias("rows")).write.mode("overwrite").parquet(f"{base}/{table}/_load_date={day}")
    return seen.get["rows"]


def run_date(spark: SparkSession, base: str, landed: DataFrame, batches: DataFrame, load_date: date) -> None:
    """All steps of one load date, in order. Fails when bronze rows are neither superseded, nor passing, nor rejected."""
    landed = landed.where(F.col("load_date") == F.lit(load_date))
    _replace(O.to_bronze(landed, P.batch_id_for("nightly")), base, "bronze", load_date)
    bronze = stored(spark, base, "bronze").where(F.col("_load_date") == F.lit(load_date)).select(
        *O.LANDED_FIELDS, F.col("_load_date").alias("load_date"), F.col("_source_file").alias("source_file")
    )
    passing, rejected = P.passing_and_rejected(bronze)
    n_rejected = _replace(P.to_quarantine(rejected, "nightly"), base, "quarantine", load_date)
    n_passing = _replace(O.conform_orders(passing), base, "silver", load_date)
    C.apply_batches(spark, batches, f"{base}/dimension", through=str(load_date), check=False)
    dimension = C.stored_dimension(spark, f"{base}/dimension", through=str(load_date))
    changed = stored(spark, base, "silver").where(F.col("_load_date") == F.lit(load_date))
    with filtered_joins(spark):
        n_changes = _replace(FX.fact_changes(changed, dimension), base, "fact", load_date)
    blank = O.blank_order_id()
    orders = bronze.agg(F.count_distinct(F.when(~blank, F.trim("order_id"))) + F.count_if(blank)).first()[0]
    if orders != n_passing + n_rejected or n_changes != n_passing:
        raise P.ReconciliationError(f"{load_date}: {orders} orders, {n_passing} passing, {n_rejected} rejected, {n_changes} in the fact")


def run_dates(spark: SparkSession, landed: DataFrame, batches: DataFrame, base: str) -> list[date]:
    """Run every load date in ascending order below ``base``."""
    create_tables(spark, base)
    landed = split_by(landed, "load_date", f"{base}/_landed/{uuid.uuid4().hex}")
    dates = sorted(r[0] for r in landed.select("load_date").distinct().collect())
    for load_date in dates:
        run_date(spark, base, landed, batches, load_date)
    return dates


def daily_order_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after the nightly job of every load date."""
    base = run_dir(spark, "nightly")
    run_dates(spark, P.landed(spark, data_dir), C.batches(spark, data_dir), base)
    return fact(spark, base)


def daily_order_run_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the fact upsert of each load date did, after running the nightly job for all of them.

    Fails if the final fact differs from ``merge_upsert``, which builds it in one pass.
    """
    landed, batches, base = P.landed(spark, data_dir), C.batches(spark, data_dir), run_dir(spark, "nightly")
    dates = run_dates(spark, landed, batches, base)
    compared = [c for c in FX.FACT_COLUMNS if c not in ("customer_key", "_loaded_at")]
    expected = C.upserted_fact(landed, C.dimension_from(batches)).select(F.lit(1).alias("side"), *compared)
    both = expected.unionByName(fact(spark, base).select(F.lit(-1).alias("side"), *compared))
    if not both.groupBy(*compared).agg(F.sum("side").alias("side")).where("side <> 0").isEmpty():
        raise UnequalFactError("the nightly fact differs from the fact built in one pass")
    log = FX.upsert_log(stored(spark, base, "fact"))
    every = spark.createDataFrame([(d,) for d in dates], "load_date date")
    state = Window.orderBy("load_date")  # a row per load date
    found = every.join(log.withColumnRenamed("_load_date", "load_date"), "load_date", "left").na.fill(0, ["inserted_orders", "updated_orders"])
    held = [
        F.coalesce(F.last(c, ignorenulls=True).over(state), F.lit(0)).cast(log.schema[c].dataType).alias(c)
        for c in ("fact_rows", "cancelled_orders", "unresolved_orders", "fact_amount")
    ]
    return found.select("load_date", "inserted_orders", "updated_orders", *held)
