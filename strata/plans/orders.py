"""Nightly order jobs: bronze landing, quality split, silver upserts, quarantine and reconciliation.

Each load date is one landing batch. The incremental functions (``load_bronze_batch``, ``upsert_silver_batch``,
``replace_quarantine_batch``) process one date and are safe to rerun. The registered jobs process every
date of the landed table; where the outcome of date-by-date processing can be stated as one query
(silver = each order's latest passing version), they compute it in one distributed pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import orders as O
from strata.operators.profile import share_profile
from strata.operators.quality import quality_report as _quality_report
from strata.operators.quality import split_by_quality, tag_rejects
from strata.operators.tables import (
    clear_partitions,
    non_zero,
    read_parquet_if_any,
    replace_rows_by_key,
    write_partitions,
)
from strata.plans.duck import iso_timestamp as _iso
from strata.session import ensure_utc, read_table, run_dir

BRONZE_PARTITION = "_load_date"


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "landed_orders")


def batch_id_for(run_id: str) -> Column:
    """Identifies one load run of one date: ``<load date>/<run id>``."""
    return F.concat_ws("/", F.col("load_date").cast("string"), F.lit(run_id))


# ----------------------------------------------------------------------------------------------- bronze

def load_bronze_batch(landed_rows: DataFrame, bronze_path: str, run_id: str | None = None) -> None:
    """Write landed rows to bronze, replacing only the load dates they contain."""
    rid = run_id or uuid.uuid4().hex[:12]
    write_partitions(O.to_bronze(landed_rows, batch_id_for(rid)), bronze_path, [BRONZE_PARTITION])


def order_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders for every load date, then one date replayed; the replay changes nothing."""
    rows = landed(spark, data_dir)
    path = run_dir(spark, "order_bronze") + "/bronze"
    load_bronze_batch(rows, path)
    last_date = rows.agg(F.max("load_date")).scalar()
    load_bronze_batch(rows.where(F.col("load_date") == last_date), path)
    return spark.read.parquet(path).select(*O.BRONZE_COLUMNS)


def replace_bronze_date(spark: SparkSession, bronze_path: str, load_date: str, corrected: DataFrame) -> DataFrame:
    """Replace one load date's bronze partition with a corrected batch; other dates stay as they are.

    An empty corrected batch empties the date.
    """
    rows = corrected.where(F.col("load_date") == F.lit(load_date).cast("date"))
    if rows.limit(1).count() == 0:
        current = spark.read.parquet(bronze_path)
        clear_partitions(spark, bronze_path, current, BRONZE_PARTITION, [load_date])
    else:
        load_bronze_batch(rows, bronze_path)
    return spark.read.parquet(bronze_path).select(*O.BRONZE_COLUMNS)


# ---------------------------------------------------------------------------------------------- quality

def apply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row tagged with ``failed rule: <name>`` for its first broken blocking rule, else NULL."""
    return tag_rejects(landed(spark, data_dir), O.ORDER_RULES).select(*O.LANDED_COLUMNS, "_reject_reason")


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.dedupe_latest(landed(spark, data_dir)).select(*O.LANDED_COLUMNS)


def find_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.find_bad_rows(landed(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per load date and rule (warnings included), each rule judged on every deduplicated row."""
    deduped = O.dedupe_latest(landed(spark, data_dir))
    return _quality_report(deduped, O.ORDER_RULES, ["load_date"])


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_profile(landed(spark, data_dir), "load_date", 20)


# ------------------------------------------------------------------------------------- silver, quarantine

def passing_and_rejected(landed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate per load date, then split by the blocking rules."""
    return split_by_quality(O.dedupe_latest(landed_rows), O.ORDER_RULES)


def to_quarantine(rejected: DataFrame, run_id: str, quarantined_at: Column | None = None) -> DataFrame:
    return rejected.select(
        *O.LANDED_FIELDS,
        batch_id_for(run_id).alias("_batch_id"),
        F.col("load_date").alias("_load_date"),
        F.col("source_file").alias("_source_file"),
        "_reject_reason",
        (quarantined_at if quarantined_at is not None else F.current_timestamp()).alias("_quarantined_at"),
    )


def replace_quarantine_batch(landed_rows: DataFrame, quarantine_path: str, run_id: str | None = None) -> None:
    """Store the rejected rows of the given load dates, replacing those dates' earlier quarantine rows.

    A date that now has no rejected row is emptied, so a rerun never leaves stale rows behind.
    """
    spark = landed_rows.sparkSession
    _, rejected = passing_and_rejected(landed_rows)
    write_partitions(to_quarantine(rejected, run_id or uuid.uuid4().hex[:12]), quarantine_path, ["_load_date"])
    current = read_parquet_if_any(spark, quarantine_path)
    if current is not None:
        dates = landed_rows.select(F.col("load_date").alias("_load_date")).distinct()
        emptied = dates.join(rejected.select(F.col("load_date").alias("_load_date")).distinct(), "_load_date", "left_anti")
        values = [r[0] for r in emptied.collect()]
        if values:
            clear_partitions(spark, quarantine_path, current, "_load_date", values)


def silver_rows(landed_rows: DataFrame) -> DataFrame:
    """Each order's latest passing, conformed version across all given load dates."""
    passing, _ = passing_and_rejected(landed_rows)
    return O.latest_passing_per_order(O.conform_orders(passing))


def upsert_silver_batch(spark: SparkSession, landed_rows: DataFrame, silver_path: str, staging_path: str) -> DataFrame:
    """Upsert one load date into silver, rewriting only partitions holding old or new versions.

    An order that a later load date has changed since keeps that version, so any date may be run again.
    """
    batch = silver_rows(landed_rows)
    stored = read_parquet_if_any(spark, silver_path)
    if stored is not None:
        later = stored.select("order_id", F.col("_load_date").alias("_stored"))
        batch = batch.join(later, "order_id", "left").where("_stored IS NULL OR _stored <= _load_date").drop("_stored")
    return replace_rows_by_key(spark, silver_path, batch, "order_id", "order_date", staging_path)


def order_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders after every load date was processed in order: one row per order, partitioned by date."""
    path = run_dir(spark, "order_silver") + "/silver"
    write_partitions(silver_rows(landed(spark, data_dir)), path, ["order_date"])
    return spark.read.parquet(path).select(*O.SILVER_COLUMNS)


def order_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine after all dates were loaded and the last date loaded again (it is replaced, not doubled)."""
    rows = landed(spark, data_dir)
    path = run_dir(spark, "order_quarantine") + "/quarantine"
    replace_quarantine_batch(rows, path)
    last_date = rows.agg(F.max("load_date")).scalar()
    replace_quarantine_batch(rows.where(F.col("load_date") == last_date), path)
    return spark.read.parquet(path).select(
        *O.LANDED_FIELDS, "_batch_id", "_load_date", "_source_file", "_reject_reason", "_quarantined_at")


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_silver_load(spark, data_dir).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


# -------------------------------------------------------------------------------------------- reconcile

def reconcile(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per load date: bronze = superseded + passing + quarantined; ``difference`` is what does not balance.

    Passing rows are recomputed from bronze (deduplicated and validated); quarantined rows are read from
    the stored quarantine table, so a double-counted rerun shows up as a non-zero difference.
    """
    b = bronze.withColumnRenamed("_load_date", "load_date").withColumnRenamed("_source_file", "source_file")
    deduped = O.dedupe_latest(b)
    passing, _ = split_by_quality(deduped, O.ORDER_RULES)
    bronze_n = b.groupBy("load_date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    dedup_n = deduped.groupBy("load_date").agg(F.count(F.lit(1)).alias("_deduped"))
    pass_n = passing.groupBy("load_date").agg(F.count(F.lit(1)).alias("passing_rows"))
    quar_n = quarantine.groupBy(F.col("_load_date").alias("load_date")).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    out = (
        bronze_n.join(dedup_n, "load_date", "left")
        .join(pass_n, "load_date", "left")
        .join(quar_n, "load_date", "full_outer")
        .na.fill(0, ["bronze_rows", "_deduped", "passing_rows", "quarantined_rows"])
    )
    return out.select(
        "load_date",
        F.col("bronze_rows").cast("bigint"),
        (F.col("bronze_rows") - F.col("_deduped")).cast("bigint").alias("superseded_rows"),
        F.col("passing_rows").cast("bigint"),
        F.col("quarantined_rows").cast("bigint"),
        (F.col("bronze_rows") - (F.col("bronze_rows") - F.col("_deduped")) - F.col("passing_rows")
         - F.col("quarantined_rows")).cast("bigint").alias("difference"),
    )


class ReconciliationError(RuntimeError):
    pass


def check_balanced(report: DataFrame) -> None:
    if non_zero(report, "difference"):
        bad = [r["load_date"] for r in report.where(F.col("difference") != 0).select("load_date").limit(20).collect()]
        raise ReconciliationError(f"load dates do not balance: {bad}")


def order_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and quarantine for every date (the last one twice), then balance each date."""
    rows = landed(spark, data_dir)
    base = run_dir(spark, "order_reconcile")
    load_bronze_batch(rows, base + "/bronze")
    replace_quarantine_batch(rows, base + "/quarantine")
    last_date = rows.agg(F.max("load_date")).scalar()
    replace_quarantine_batch(rows.where(F.col("load_date") == last_date), base + "/quarantine")
    report = reconcile(spark.read.parquet(base + "/bronze"), spark.read.parquet(base + "/quarantine"))
    check_balanced(report)
    return report


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the landed tables registered as views.


_RULE_TESTS = f"""
    coalesce(order_id IS NOT NULL AND trim(order_id, ' ') <> '', false) AS r1,
    coalesce(customer_id IS NOT NULL, false) AS r2,
    coalesce(regexp_full_match(quantity, '-?[0-9]+'), false) AS r3,
    coalesce(regexp_full_match(quantity, '-?[0-9]+') AND try_cast(quantity AS INTEGER) > 0, false) AS r4,
    coalesce(regexp_full_match(unit_price, '-?[0-9]+(\\.[0-9]+)?'), false) AS r5,
    coalesce(regexp_full_match(unit_price, '-?[0-9]+(\\.[0-9]+)?') AND try_cast(unit_price AS DOUBLE) >= 0, false) AS r6,
    {_iso('order_ts')} IS NOT NULL AS r7,
    coalesce(status IN ('placed', 'shipped', 'delivered', 'cancelled'), false) AS r8"""

_REASON = """CASE WHEN NOT r1 THEN 'failed rule: order_id_present' WHEN NOT r2 THEN 'failed rule: customer_id_present'
    WHEN NOT r3 THEN 'failed rule: quantity_is_integer' WHEN NOT r4 THEN 'failed rule: quantity_positive'
    WHEN NOT r5 THEN 'failed rule: unit_price_numeric' WHEN NOT r6 THEN 'failed rule: unit_price_not_negative'
    WHEN NOT r7 THEN 'failed rule: order_ts_parseable' END"""

_DEDUPED = f"""
deduped AS (
  SELECT * FROM landed_orders WHERE trim(order_id, ' ') IS NOT NULL AND trim(order_id, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY load_date, trim(order_id, ' ') ORDER BY {_iso('updated_at')} DESC NULLS LAST,
    order_ts DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, status DESC NULLS LAST,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_id DESC NULLS LAST, source_file DESC NULLS LAST) = 1
  UNION ALL
  SELECT * FROM landed_orders WHERE trim(order_id, ' ') IS NULL OR trim(order_id, ' ') = ''
),
checked AS (SELECT *, {_RULE_TESTS} FROM deduped),
passing AS (SELECT * FROM checked WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7)"""

APPLY_QUALITY_SQL = f"""
WITH checked AS (SELECT *, {_RULE_TESTS} FROM landed_orders)
SELECT order_id, customer_id, product_id, quantity, unit_price, order_ts, status, updated_at, load_date, source_file,
       {_REASON} AS _reject_reason
FROM checked"""

DEDUPE_LATEST_SQL = "WITH " + _DEDUPED + """
SELECT order_id, customer_id, product_id, quantity, unit_price, order_ts, status, updated_at, load_date, source_file
FROM deduped"""

FIND_BAD_ROWS_SQL = """
SELECT * FROM landed_orders
WHERE order_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR unit_price IS NULL
   OR regexp_full_match(trim(quantity, ' '), '-[0-9]+') OR regexp_full_match(trim(quantity, ' '), '0+')"""

QUALITY_REPORT_SQL = "WITH " + _DEDUPED + """
SELECT load_date, rule, severity, failed, rows_checked FROM (
  SELECT load_date, count(*) AS rows_checked,
    count(*) FILTER (WHERE NOT r1) AS order_id_present, count(*) FILTER (WHERE NOT r2) AS customer_id_present,
    count(*) FILTER (WHERE NOT r3) AS quantity_is_integer, count(*) FILTER (WHERE NOT r4) AS quantity_positive,
    count(*) FILTER (WHERE NOT r5) AS unit_price_numeric, count(*) FILTER (WHERE NOT r6) AS unit_price_not_negative,
    count(*) FILTER (WHERE NOT r7) AS order_ts_parseable, count(*) FILTER (WHERE NOT r8) AS status_known
  FROM checked GROUP BY load_date
) UNPIVOT (failed FOR rule IN (order_id_present, customer_id_present, quantity_is_integer, quantity_positive,
                               unit_price_numeric, unit_price_not_negative, order_ts_parseable, status_known))
JOIN (VALUES ('order_id_present', 'QUARANTINE'), ('customer_id_present', 'QUARANTINE'),
             ('quantity_is_integer', 'QUARANTINE'), ('quantity_positive', 'QUARANTINE'),
             ('unit_price_numeric', 'QUARANTINE'), ('unit_price_not_negative', 'QUARANTINE'),
             ('order_ts_parseable', 'QUARANTINE'), ('status_known', 'WARN')) AS s(rname, severity) ON s.rname = rule"""

PARTITION_PROFILE_SQL = """
WITH c AS (SELECT load_date, count(*) AS rows FROM landed_orders GROUP BY load_date),
t AS (SELECT count(*) AS total FROM landed_orders)
SELECT load_date, rows, ((rows * 20000 + total) // (2 * total)) / 100.0 AS pct
FROM c, t ORDER BY rows DESC, load_date ASC LIMIT 20"""

_SILVER = _DEDUPED + f""",
conformed AS (
  SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
         CAST(quantity AS INTEGER) AS quantity,
         CAST(CAST(unit_price AS DECIMAL(38, 10)) AS DECIMAL(18, 2)) AS unit_price,
         CAST(CAST(CAST(unit_price AS DECIMAL(38, 10)) AS DECIMAL(18, 2)) * CAST(quantity AS INTEGER) AS DECIMAL(18, 2)) AS line_amount,
         {_iso('order_ts')} AS order_ts, CAST({_iso('order_ts')} AS DATE) AS order_date,
         lower(trim(status, ' ')) AS status, {_iso('updated_at')} AS updated_at, load_date AS _load_date
  FROM passing
),
silver AS (SELECT * FROM conformed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _load_date DESC) = 1)"""

ORDER_SILVER_SQL = "WITH " + _SILVER + " SELECT * FROM silver"

COUNT_BY_SQL = "WITH " + _SILVER + " SELECT status, count(*) AS rows FROM silver GROUP BY status"

ORDER_LOAD_RECONCILE_SQL = "WITH " + _DEDUPED + """
SELECT b.load_date, b.n AS bronze_rows, b.n - d.n AS superseded_rows, coalesce(p.n, 0) AS passing_rows,
       d.n - coalesce(p.n, 0) AS quarantined_rows, 0::BIGINT AS difference
FROM (SELECT load_date, count(*) AS n FROM landed_orders GROUP BY 1) b
JOIN (SELECT load_date, count(*) AS n FROM deduped GROUP BY 1) d USING (load_date)
LEFT JOIN (SELECT load_date, count(*) AS n FROM passing GROUP BY 1) p USING (load_date)"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected deduplicated order rows per load date and reject reason, for the data-quality dashboard."""
    _, rejected = passing_and_rejected(landed(spark, data_dir))
    return rejected.groupBy("load_date", "_reject_reason").agg(F.count(F.lit(1)).alias("rows"))


QUARANTINE_SUMMARY_SQL = "WITH " + _DEDUPED + f""",
reasoned AS (SELECT load_date, {_REASON} AS _reject_reason FROM checked)
SELECT load_date, _reject_reason, count(*) AS rows FROM reasoned WHERE _reject_reason IS NOT NULL GROUP BY 1, 2"""


def late_arriving_orders(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Silver orders that first landed at least ``min_days`` after their own order date.

    Orders normally land one or two days after they are placed. Late ones are filed under their own order
    date in silver; this report lists them with the date they first passed validation and the days late.
    """
    passing, _ = passing_and_rejected(landed(spark, data_dir))
    first_load = passing.groupBy(F.trim("order_id").alias("order_id")).agg(F.min("load_date").alias("first_load_date"))
    silver = silver_rows(landed(spark, data_dir)).select("order_id", "order_date", "status")
    joined = silver.join(first_load, "order_id")
    days = F.datediff("first_load_date", "order_date")
    return joined.where(days >= min_days).select(
        "order_id", "order_date", "first_load_date", days.alias("days_late"), "status")


LATE_ARRIVING_ORDERS_SQL = "WITH " + _SILVER + """,
first_load AS (SELECT trim(order_id, ' ') AS order_id, min(load_date) AS first_load_date FROM passing GROUP BY 1)
SELECT s.order_id, s.order_date, f.first_load_date, CAST(f.first_load_date - s.order_date AS INTEGER) AS days_late,
       s.status
FROM silver s JOIN first_load f USING (order_id)
WHERE f.first_load_date - s.order_date >= 3"""
