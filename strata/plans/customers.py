"""Customer dimension, versioned customer table and the sales fact built on them.

The dimension job applies weekly batches in date order and writes the versions that each opens and closes. Jobs that only read the finished dimension derive it with ``scd2_rebuild``, which returns the
same versions in one distributed pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import change_hash as _change_hash
from strata.operators import dimensions as D
from strata.operators import facts as FX
from strata.operators import merge as M
from strata.operators import orders as O
from strata.operators import snapshots as S
from strata.operators.joins import join_as_of as _join_as_of
from strata.operators.joins import missing_current
from strata.operators.layout import with_file_number, zorder_by
from strata.operators.tables import finished_parts, write_partitions
from strata.plans import orders as order_jobs
from strata.plans.duck import iso_timestamp as _iso
from strata.session import ensure_utc, read_table, run_dir

LATEST_BATCH = "2024-06-17"
SNAPSHOT_COLUMNS = ["customer_id", "full_name", "email", "city", "region", "segment"]


class DimensionCheckError(RuntimeError):
    pass


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "customer_batches")


def dimension_from(rows: DataFrame) -> DataFrame:
    """The finished Type 2 dimension for the given batch rows (one pass)."""
    return D.scd2_rebuild(D.prepare_batch(rows))


# -------------------------------------------------------------------------------------------- dimension

def change_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = batches(spark, data_dir)
    return rows.select("customer_id", "batch_date", "updated_at", *D.TRACKED, _change_hash(*D.TRACKED).alias("row_hash"))


def check_dimension(dim: DataFrame) -> None:
    """Fail when a key lacks exactly one current version or two versions of a key overlap."""
    if D.check_current(dim).limit(1).count() or D.overlapping_versions(dim).limit(1).count():
        raise DimensionCheckError("dimension has keys without one current version or with overlapping versions")


def stored_dimension(spark: SparkSession, root: str, through: str | None = None) -> DataFrame:
    """The dimension below ``root`` after its last applied batch, or after the last one dated up to ``through``.

    ``open`` holds the open versions after each batch, ``closed`` those that each batch closed.
    """
    applied = [name for name in finished_parts(spark, f"{root}/open") if through is None or name <= f"batch_date={through}"]
    if not applied:
        return D.empty_dimension(spark)
    paths = [f"{root}/open/{applied[-1]}", *[f"{root}/closed/{name}" for name in applied]]
    return spark.read.schema(D.DIM_SCHEMA).parquet(*paths)


def apply_batches(spark: SparkSession, rows: DataFrame, root: str, through: str | None = None, check: bool = True) -> DataFrame:
    """Apply the batches in ``rows``, up to ``through``, to the dimension below ``root`` in date order.

    Batches that are not newer than the last applied one change nothing. The open versions are written last, so a batch
    that was stopped is simply applied again. Returns the whole dimension, checked for one current version per key and
    no overlaps.
    """
    applied = finished_parts(spark, f"{root}/open")
    last = applied[-1].removeprefix("batch_date=") if applied else ""
    dates = sorted(str(r[0]) for r in rows.select("batch_date").distinct().collect())
    dates = [d for d in dates if last < d <= (through or d)]
    if dates:
        stage = f"{root}/_prepared/{uuid.uuid4().hex}"
        prepared = D.prepare_batch(rows.where(F.col("batch_date").between(F.lit(dates[0]).cast("date"), F.lit(dates[-1]).cast("date"))))
        prepared.write.partitionBy("batch_date").parquet(stage)
        # Batches without usable rows have no files.
        prepared = spark.read.schema(prepared.schema).parquet(stage)
        current = spark.read.schema(D.DIM_SCHEMA).parquet(f"{root}/open/{applied[-1]}") if applied else D.empty_dimension(spark)
        for day in dates:
            closed, opened = D.apply_batch(current, prepared.where(F.col("batch_date") == F.lit(day).cast("date")), day)
            closed.write.mode("overwrite").parquet(f"{root}/closed/batch_date={day}")
            opened.write.mode("overwrite").parquet(f"{root}/open/batch_date={day}")
            current = spark.read.schema(D.DIM_SCHEMA).parquet(f"{root}/open/batch_date={day}")
    dimension = stored_dimension(spark, root, through)
    if check:
        check_dimension(dimension)
    return dimension


def customer_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 customer dimension after applying every weekly batch in date order."""
    dim = apply_batches(spark, batches(spark, data_dir), run_dir(spark, "customer_dimension"))
    return dim.select(*D.DIM_COLUMNS)


def customer_dimension_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = batches(spark, data_dir)
    rejected = rows.groupBy("batch_date").agg(F.count_if(D.blank_key()).alias("rejected_rows"))
    return D.batch_outcomes(D.prepare_batch(rows), rejected)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.history(dimension_from(batches(spark, data_dir)))


def join_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the latest batch with no current version in the dimension built from earlier batches."""
    rows = batches(spark, data_dir)
    latest = F.lit(LATEST_BATCH).cast("date")
    dim = dimension_from(rows.where(F.col("batch_date") < latest))
    keys = rows.where((F.col("batch_date") == latest) & ~D.blank_key()).select(F.trim("customer_id").alias("customer_id"))
    return missing_current(keys, dim, "customer_id")


def visible_rows(dim: DataFrame, reader_groups: list[str], reader_region: str | None) -> DataFrame:
    """Row filter: administrators see every row, others only rows of their own region (never NULL)."""
    if "data-admins" in reader_groups:
        return dim
    return dim.where(F.coalesce(F.col("region") == F.lit(reader_region), F.lit(False)))


def region_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = dimension_from(batches(spark, data_dir)).where(F.col("is_current"))
    return visible_rows(dim, ["analysts"], "WEST").select(*D.DIM_COLUMNS)


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite name and email on current versions whose tracked hash equals the latest batch's row."""
    rows = batches(spark, data_dir)
    latest = F.lit(LATEST_BATCH).cast("date")
    target = dimension_from(rows.where(F.col("batch_date") < latest)).where(F.col("is_current"))
    source = D.prepare_batch(rows.where(F.col("batch_date") == latest))
    cols = ["customer_id", "full_name", "email", "city", "region", "segment", "valid_from", "row_hash"]
    updated = M.merge_update(
        target.select(*cols), source.select("customer_id", "full_name", "email", "row_hash"), ["customer_id"],
        F.col("t.row_hash") == F.col("s.row_hash"), ["full_name", "email"],
    )
    return updated


# -------------------------------------------------------------------------------------------- snapshots

def snapshot_rows(rows: DataFrame) -> DataFrame:
    """Every version of the customer table: version v is version v-1 with batch v upserted."""
    prepared = D.prepare_batch(rows)
    calendar = prepared.select("batch_date").distinct().withColumn(
        "_v", (F.row_number().over(Window.orderBy("batch_date")) - 1).cast("int"))
    last = calendar.agg(F.max("_v")).scalar()
    versioned = prepared.join(F.broadcast(calendar), "batch_date")
    filled = S.fill_forward_versions(versioned, "customer_id", "_v", F.lit(last), SNAPSHOT_COLUMNS[1:])
    stamps = calendar.select(
        F.col("_v").alias(S.VERSION),
        F.to_timestamp(F.col("batch_date").cast("string")).alias(S.SNAPSHOT_TS),
        F.when(F.col("_v") == 0, F.lit("WRITE")).otherwise(F.lit("MERGE")).alias(S.OPERATION),
    )
    return filled.join(F.broadcast(stamps), S.VERSION).select(S.VERSION, *SNAPSHOT_COLUMNS, S.SNAPSHOT_TS, S.OPERATION)


def build_snapshot_table(spark: SparkSession, data_dir: str) -> str:
    path = run_dir(spark, "customer_snapshots") + "/customers"
    snapshot_rows(batches(spark, data_dir)).hint("rebalance", S.VERSION).write.mode("append") \
        .partitionBy(S.VERSION).parquet(path)
    return path


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(build_snapshot_table(spark, data_dir))


def customer_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir).select(S.VERSION, *SNAPSHOT_COLUMNS, S.SNAPSHOT_TS, S.OPERATION)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snapshots(spark, data_dir)
    return S.read_version(snaps, S.version_at(snaps, "2024-05-10 12:00:00"), SNAPSHOT_COLUMNS)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.history(_snapshots(spark, data_dir))


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append version 3's rows as the next version (operation RESTORE) and return that version."""
    path = build_snapshot_table(spark, data_dir)
    old = S.read_version(spark.read.parquet(path), 3, SNAPSHOT_COLUMNS)
    nxt = S.append_version(spark, path, old, "RESTORE", SNAPSHOT_COLUMNS)
    out = spark.read.parquet(path).where(F.col(S.VERSION) == nxt)
    return out.select(S.VERSION, *SNAPSHOT_COLUMNS, S.SNAPSHOT_TS, S.OPERATION)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snapshots(spark, data_dir)
    cols = SNAPSHOT_COLUMNS
    return S.change_feed(S.read_version(snaps, 5, cols), S.read_version(snaps, 6, cols), "customer_id", cols[1:])


def snapshot_except(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snapshots(spark, data_dir)
    return S.rows_not_in(S.read_version(snaps, 6, SNAPSHOT_COLUMNS), S.read_version(snaps, 5, SNAPSHOT_COLUMNS),
                         SNAPSHOT_COLUMNS)


def latest_version_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snapshots(spark, data_dir)
    last = snaps.agg(F.max(S.VERSION)).first()[0]
    return S.read_version(snaps, last, SNAPSHOT_COLUMNS)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set segment ENTERPRISE on NORTH small-business customers of the latest version."""
    return promote_northern_firms(latest_version_rows(spark, data_dir))


def promote_northern_firms(rows: DataFrame) -> DataFrame:
    pred = (F.col("region") == "NORTH") & (F.col("segment") == "SMALL_BUSINESS")
    return M.update_where(rows, pred, {"segment": F.lit("ENTERPRISE")})


# ------------------------------------------------------------------------------------------------- fact

def _silver_and_dimension(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    silver = order_jobs.silver_rows(order_jobs.landed(spark, data_dir))
    return silver, dimension_from(batches(spark, data_dir))


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows from silver orders with the customer version valid on each order date; written by date key."""
    silver, dim = _silver_and_dimension(spark, data_dir)
    path = run_dir(spark, "sales_fact") + "/fact"
    write_partitions(FX.build_fact(silver, dim), path, ["order_date_key"])
    fact = spark.read.parquet(path).select(*FX.FACT_COLUMNS)
    check = FX.rowcount_check(silver, fact).first()
    if not (check["fact_rows"] == check["silver_rows"] == check["distinct_fact_orders"]):
        raise RuntimeError(f"fact build fanned out or lost rows: {check.asDict()}")
    return fact


def fact_zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file that holds each fact row after clustering by customer and by order date alike."""
    path = run_dir(spark, "clustered_fact") + "/fact"
    zorder_by(sales_fact_load(spark, data_dir), ["customer_key", "order_date_key"], path, files=64)
    return with_file_number(spark, path).select("order_id", "customer_key", "order_date_key", "file_no")


def join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, dim = _silver_and_dimension(spark, data_dir)
    return _join_as_of(silver.select("order_id", "customer_id", "order_date"), dim, "customer_id", "order_date", [])


def fact_check_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, dim = _silver_and_dimension(spark, data_dir)
    return FX.rowcount_check(silver, FX.build_fact(silver, dim))


def join_fact_current_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, dim = _silver_and_dimension(spark, data_dir)
    return FX.join_current(FX.build_fact(silver, dim), dim)


def regional_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by the region customers had when they ordered, beside the same sales by their region now."""
    silver, dim = _silver_and_dimension(spark, data_dir)
    return FX.regional_sales(FX.build_fact(silver, dim), dim)


def upserted_fact(landed_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """What date-by-date upserts leave of all passing orders, with customer versions of the finished dimension."""
    passing, _ = order_jobs.passing_and_rejected(landed_rows)
    return FX.merged_changes(FX.fact_changes(O.conform_orders(passing), dim))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after upserting every load date's orders, written by date key.

    Fails when a load date holds two rows for one order.
    """
    path = run_dir(spark, "upserted_fact") + "/fact"
    rows = order_jobs.landed(spark, data_dir)
    write_partitions(upserted_fact(rows, dimension_from(batches(spark, data_dir))), path, ["order_date_key"])
    return spark.read.parquet(path).select(*FX.FACT_COLUMNS)


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the landed tables registered as views.

_PREPARED = f"""
prepared AS (
  SELECT batch_date, trim(customer_id, ' ') AS customer_id, full_name, email, city, region, segment,
         substr(sha256(coalesce(city, '') || chr(31) || coalesce(region, '') || chr(31) || coalesce(segment, '')), 1, 32)
           AS row_hash
  FROM customer_batches
  WHERE trim(customer_id, ' ') IS NOT NULL AND trim(customer_id, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY batch_date, trim(customer_id, ' ') ORDER BY {_iso('updated_at')} DESC NULLS LAST,
    full_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST,
    segment DESC NULLS LAST) = 1
)"""


def _dimension_sql(where: str = "TRUE") -> str:
    return _PREPARED.replace("WHERE trim(customer_id", f"WHERE {where} AND trim(customer_id") + """,
marked AS (
  SELECT *, CASE WHEN lag(row_hash) OVER (PARTITION BY customer_id ORDER BY batch_date) IS DISTINCT FROM row_hash
            THEN 1 ELSE 0 END AS starts
  FROM prepared
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY batch_date ROWS UNBOUNDED PRECEDING) AS v FROM marked),
versions AS (
  SELECT customer_id, v, min(batch_date) AS valid_from,
         arg_min_null(city, batch_date) AS city, arg_min_null(region, batch_date) AS region,
         arg_min_null(segment, batch_date) AS segment, arg_min_null(row_hash, batch_date) AS row_hash,
         arg_max_null(full_name, batch_date) AS full_name, arg_max_null(email, batch_date) AS email
  FROM runs GROUP BY customer_id, v
),
dim AS (
  SELECT ('0x' || substr(sha256(customer_id || chr(31) || CAST(valid_from AS VARCHAR)), 1, 15))::BIGINT AS customer_key,
         customer_id, full_name, email, city, region, segment, valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY v), DATE '9999-12-31') AS valid_to,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY v) IS NULL AS is_current, row_hash
  FROM versions
)"""


CHANGE_HASH_SQL = """
SELECT customer_id, batch_date, updated_at, city, region, segment,
       substr(sha256(coalesce(city, '') || chr(31) || coalesce(region, '') || chr(31) || coalesce(segment, '')), 1, 32)
         AS row_hash
FROM customer_batches"""

CUSTOMER_DIMENSION_SQL = "WITH " + _dimension_sql() + " SELECT * FROM dim"

SCD2_HISTORY_SQL = "WITH " + _dimension_sql() + """
SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS INTEGER) AS version_number
FROM dim ORDER BY customer_id, valid_from"""

CUSTOMER_DIMENSION_OUTCOMES_SQL = "WITH " + _PREPARED + """,
marked AS (SELECT batch_date, row_hash, lag(row_hash) OVER (PARTITION BY customer_id ORDER BY batch_date) AS prev FROM prepared),
per AS (
  SELECT batch_date, count(*) FILTER (WHERE prev IS NULL) AS new_keys,
         count(*) FILTER (WHERE prev <> row_hash) AS changed_keys, count(*) FILTER (WHERE prev = row_hash) AS unchanged_keys
  FROM marked GROUP BY batch_date
),
rej AS (
  SELECT batch_date, count(*) FILTER (WHERE trim(customer_id, ' ') IS NULL OR trim(customer_id, ' ') = '') AS rejected_rows
  FROM customer_batches GROUP BY batch_date
),
b AS (
  SELECT batch_date, rejected_rows, coalesce(new_keys, 0) AS new_keys, coalesce(changed_keys, 0) AS changed_keys,
         coalesce(unchanged_keys, 0) AS unchanged_keys
  FROM rej LEFT JOIN per USING (batch_date)
)
SELECT batch_date, rejected_rows, new_keys, changed_keys, unchanged_keys,
       (coalesce(sum(new_keys) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         - changed_keys - unchanged_keys)::BIGINT AS absent_keys,
       sum(new_keys + changed_keys) OVER (ORDER BY batch_date ROWS UNBOUNDED PRECEDING)::BIGINT AS versions_after,
       sum(new_keys) OVER (ORDER BY batch_date ROWS UNBOUNDED PRECEDING)::BIGINT AS current_after
FROM b"""

JOIN_MISSING_KEYS_SQL = "WITH " + _dimension_sql("batch_date < DATE '2024-06-17'") + """
SELECT DISTINCT trim(customer_id, ' ') AS customer_id FROM customer_batches
WHERE batch_date = DATE '2024-06-17' AND trim(customer_id, ' ') IS NOT NULL AND trim(customer_id, ' ') <> ''
  AND trim(customer_id, ' ') NOT IN (SELECT customer_id FROM dim WHERE is_current)"""

REGION_ROW_FILTER_SQL = "WITH " + _dimension_sql() + " SELECT * FROM dim WHERE is_current AND region = 'WEST'"

MERGE_UPDATE_SQL = "WITH " + _dimension_sql("batch_date < DATE '2024-06-17'") + ", " + \
    _PREPARED.replace("prepared AS", "src AS").replace("WHERE trim(customer_id", "WHERE batch_date = DATE '2024-06-17' AND trim(customer_id") + """
SELECT d.customer_id,
       CASE WHEN s.row_hash = d.row_hash THEN s.full_name ELSE d.full_name END AS full_name,
       CASE WHEN s.row_hash = d.row_hash THEN s.email ELSE d.email END AS email,
       d.city, d.region, d.segment, d.valid_from, d.row_hash
FROM dim d LEFT JOIN src s ON s.customer_id = d.customer_id
WHERE d.is_current"""

_SNAPSHOTS = _PREPARED + """,
cal AS (SELECT batch_date, CAST(row_number() OVER (ORDER BY batch_date) - 1 AS INTEGER) AS v
        FROM (SELECT DISTINCT batch_date FROM prepared)),
spans AS (
  SELECT p.*, cal.v,
         coalesce(lead(cal.v) OVER (PARTITION BY customer_id ORDER BY cal.v) - 1, (SELECT max(v) FROM cal)) AS until
  FROM prepared p JOIN cal USING (batch_date)
),
snaps AS (
  SELECT CAST(g.version AS INTEGER) AS _version, s.customer_id, s.full_name, s.email, s.city, s.region, s.segment,
         CAST(c.batch_date AS TIMESTAMP) AS _snapshot_ts, CASE WHEN g.version = 0 THEN 'WRITE' ELSE 'MERGE' END AS _operation
  FROM spans s, generate_series(s.v, s.until) AS g(version)
  JOIN cal c ON c.v = g.version
)"""

CUSTOMER_SNAPSHOT_BUILD_SQL = "WITH " + _SNAPSHOTS + " SELECT * FROM snaps"

SNAPSHOT_AS_OF_SQL = "WITH " + _SNAPSHOTS + """
SELECT customer_id, full_name, email, city, region, segment FROM snaps
WHERE _version = (SELECT max(_version) FROM snaps WHERE _snapshot_ts <= TIMESTAMP '2024-05-10 12:00:00')"""

SNAPSHOT_HISTORY_SQL = "WITH " + _SNAPSHOTS + """
SELECT _version AS version, _snapshot_ts AS snapshot_ts, _operation AS operation, count(*) AS row_count
FROM snaps GROUP BY ALL ORDER BY version DESC"""

CHANGE_FEED_SQL = "WITH " + _SNAPSHOTS + """,
o AS (SELECT * FROM snaps WHERE _version = 5), n AS (SELECT * FROM snaps WHERE _version = 6)
SELECT n.customer_id, n.full_name, n.email, n.city, n.region, n.segment, 'insert' AS change_type
FROM n ANTI JOIN o USING (customer_id)
UNION ALL
SELECT o.customer_id, o.full_name, o.email, o.city, o.region, o.segment, 'delete' FROM o ANTI JOIN n USING (customer_id)
UNION ALL
SELECT o.customer_id, o.full_name, o.email, o.city, o.region, o.segment, 'update_preimage'
FROM o JOIN n USING (customer_id)
WHERE (o.full_name, o.email, o.city, o.region, o.segment) IS DISTINCT FROM (n.full_name, n.email, n.city, n.region, n.segment)
UNION ALL
SELECT n.customer_id, n.full_name, n.email, n.city, n.region, n.segment, 'update_postimage'
FROM o JOIN n USING (customer_id)
WHERE (o.full_name, o.email, o.city, o.region, o.segment) IS DISTINCT FROM (n.full_name, n.email, n.city, n.region, n.segment)"""

SNAPSHOT_EXCEPT_SQL = "WITH " + _SNAPSHOTS + """
SELECT customer_id, full_name, email, city, region, segment FROM snaps WHERE _version = 6
EXCEPT
SELECT customer_id, full_name, email, city, region, segment FROM snaps WHERE _version = 5"""

UPDATE_WHERE_SQL = "WITH " + _SNAPSHOTS + """
SELECT customer_id, full_name, email, city, region,
       CASE WHEN region = 'NORTH' AND segment = 'SMALL_BUSINESS' THEN 'ENTERPRISE' ELSE segment END AS segment
FROM snaps WHERE _version = (SELECT max(_version) FROM snaps)"""

_FACT = "WITH " + order_jobs._SILVER + ", " + _dimension_sql().replace("prepared AS", "prepared AS", 1) + """,
fact AS (
  SELECT CAST(strftime(s.order_date, '%Y%m%d') AS INTEGER) AS order_date_key, d.customer_key, s.customer_id, s.order_id,
         s.quantity, s.unit_price, s.line_amount, coalesce(s.status = 'cancelled', false) AS is_cancelled,
         s.order_date, d.valid_from, d.valid_to
  FROM silver s LEFT JOIN dim d ON d.customer_id = s.customer_id AND d.valid_from <= s.order_date AND s.order_date < d.valid_to
)"""

SALES_FACT_SQL = _FACT + """
SELECT order_date_key, customer_key, customer_id, order_id, quantity, unit_price, line_amount, is_cancelled FROM fact"""

JOIN_AS_OF_SQL = _FACT + " SELECT order_id, customer_id, order_date, valid_from, valid_to FROM fact"

FACT_CHECK_ROWCOUNT_SQL = _FACT + """
SELECT (SELECT count(*) FROM silver) AS silver_rows, count(*) AS fact_rows, count(DISTINCT order_id) AS distinct_fact_orders,
       count(*) FILTER (WHERE customer_key IS NULL) AS unresolved_rows FROM fact"""

JOIN_FACT_CURRENT_DIM_SQL = _FACT + """
SELECT f.order_id, f.order_date_key, f.line_amount, d.customer_key, d.customer_id, d.city, d.region, d.segment
FROM fact f JOIN dim d ON d.customer_key = f.customer_key WHERE d.is_current"""

REGIONAL_SALES_SQL = _FACT + """,
kept AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, * FROM fact WHERE NOT is_cancelled),
sides AS (
  SELECT k.month, d.region, k.line_amount AS before, NULL AS after FROM kept k LEFT JOIN dim d ON d.customer_key = k.customer_key
  UNION ALL
  SELECT k.month, d.region, NULL, k.line_amount FROM kept k LEFT JOIN dim d ON d.customer_id = k.customer_id AND d.is_current
)
SELECT month, region, count(before) AS orders_then, coalesce(sum(before), 0) AS sales_then,
       count(after) AS orders_now, coalesce(sum(after), 0) AS sales_now
FROM sides GROUP BY month, region"""

MERGE_UPSERT_SQL = "WITH " + order_jobs._SILVER.replace("silver AS (SELECT * FROM conformed QUALIFY", "unused AS (SELECT * FROM conformed QUALIFY") + ", " + _dimension_sql() + """,
shaped AS (
  SELECT c.*, d.customer_key FROM conformed c
  LEFT JOIN dim d ON d.customer_id = c.customer_id AND d.valid_from <= c.order_date AND c.order_date < d.valid_to
),
firsts AS (SELECT * FROM shaped QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _load_date) = 1),
lasts AS (SELECT * FROM shaped QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _load_date DESC) = 1)
SELECT CAST(strftime(f.order_date, '%Y%m%d') AS INTEGER) AS order_date_key, f.customer_key, f.customer_id, f.order_id,
       l.quantity, f.unit_price, l.line_amount, coalesce(l.status = 'cancelled', false) AS is_cancelled
FROM firsts f JOIN lasts l USING (order_id)"""
