"""Type 2 slowly changing dimension for customers.

Tracked columns (city, region, segment) open a new version when their change hash differs; Type 1 columns
(full_name, email) overwrite the open version in place. Versions are half-open ``[valid_from, valid_to)``;
the open version ends at 9999-12-31.

Two equal ways to build the dimension:

* ``apply_batch`` tells which versions a batch closes and which are open after it. Used batch by batch; closed versions
  are never read or written again.
* ``scd2_rebuild`` derives every version from all batches in one pass: a version starts wherever a key's
  hash differs from its previous appearance. Used to backfill or to verify the incremental table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import change_hash, parse_iso_timestamp, surrogate_key
from strata.operators.dedupe import keep_latest_per_key

KEY = "customer_id"
TRACKED = ["city", "region", "segment"]
TYPE1 = ["full_name", "email"]
OPEN_END = "9999-12-31"
DIM_COLUMNS = [
    "customer_key", "customer_id", "full_name", "email", "city", "region", "segment",
    "valid_from", "valid_to", "is_current", "row_hash",
]


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def blank_key(col: str = KEY) -> Column:
    t = F.trim(F.col(col))
    return t.isNull() | (t == "")


def prepare_batch(rows: DataFrame, tracked: Sequence[str] = TRACKED, date_col: str = "batch_date") -> DataFrame:
    """One row per (batch date, trimmed key): the latest by parsed ``updated_at``, ties to the greater
    full_name, email, city, region, segment text. Rows with a NULL or blank key are dropped; adds row_hash."""
    keyed = rows.where(~blank_key()).withColumn(KEY, F.trim(F.col(KEY)))
    order = [parse_iso_timestamp("updated_at")] + [F.col(c) for c in ("full_name", "email", "city", "region", "segment")]
    picked = keep_latest_per_key(keyed, [date_col, KEY], order)
    return picked.select(date_col, KEY, *TYPE1, *TRACKED, change_hash(*tracked).alias("row_hash"))


DIM_SCHEMA = (
    "customer_key bigint, customer_id string, full_name string, email string, city string, region string, "
    "segment string, valid_from date, valid_to date, is_current boolean, row_hash string"
)


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_SCHEMA)


def apply_batch(open_versions: DataFrame, batch: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """The versions that a prepared batch dated ``on`` closes, and all open versions after it.

    Open versions must be older than the batch. Each customer has at most one of them and one row in the batch; grouping
    by customer brings the two together. A row with another hash, or of a new customer, opens a version; one with the
    same hash passes on its name and email.
    """
    day = F.lit(on).cast("date")
    held = open_versions.select(KEY, F.struct(*DIM_COLUMNS).alias("held"))
    sent = batch.select(KEY, F.struct(*TYPE1, *TRACKED, "row_hash").alias("sent"))
    met = held.unionByName(sent, allowMissingColumns=True).groupBy(KEY).agg(F.max("held").alias("held"), F.max("sent").alias("sent"))
    opens = F.coalesce(F.col("held.row_hash") != F.col("sent.row_hash"), F.col("held").isNull())
    closed = met.where(opens & F.col("held").isNotNull()).select("held.*").withColumns({"valid_to": day, "is_current": F.lit(False)})
    taken = {c: F.col("sent").isNotNull() for c in TYPE1} | {c: opens for c in (*TRACKED, "row_hash")}
    current = met.select(
        KEY,
        F.when(opens, day).otherwise(F.col("held.valid_from")).alias("valid_from"),
        *[F.when(new, F.col(f"sent.{c}")).otherwise(F.col(f"held.{c}")).alias(c) for c, new in taken.items()],
    ).withColumns({"customer_key": surrogate_key(KEY, "valid_from"), "valid_to": open_end(), "is_current": F.lit(True)})
    return closed, current.select(*DIM_COLUMNS)


def scd2_rebuild(prepared: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """All versions from every prepared batch row in one pass.

    Per key in date order, a run of equal hashes is one version: tracked values come from the run's first
    row, full_name and email from its last row; it is valid from the run's first date to the next run's.
    """
    w = Window.partitionBy(KEY).orderBy(date_col)
    marked = prepared.withColumn(
        "_starts", F.coalesce(F.lag("row_hash").over(w) != F.col("row_hash"), F.lit(True)).cast("int")
    ).withColumn("_version", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct(*[F.col(c) for c in TRACKED], F.col("row_hash"))
    last = F.struct(*[F.col(c) for c in TYPE1])
    runs = marked.groupBy(KEY, "_version").agg(
        F.min(date_col).alias("valid_from"),
        F.min_by(first, F.col(date_col)).alias("_first"),
        F.max_by(last, F.col(date_col)).alias("_last"),
    )
    wv = Window.partitionBy(KEY).orderBy("_version")
    versions = runs.withColumn("_next", F.lead("valid_from").over(wv)).select(
        KEY, "_last.*", "_first.*", "valid_from",
        F.coalesce(F.col("_next"), open_end()).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
    return versions.select(surrogate_key(KEY, "valid_from").alias("customer_key"), *DIM_COLUMNS[1:])


def batch_outcomes(prepared: DataFrame, rejected_per_batch: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Per batch: rejected rows, new/changed/unchanged/absent keys, dimension size and open versions after it.

    Derived from each key's previous appearance (its open version's hash), then cumulated over the batch
    dates; only the one-row-per-batch summary is windowed without a partition key.
    """
    w = Window.partitionBy(KEY).orderBy(date_col)
    prev = F.lag("row_hash").over(w)
    marked = prepared.withColumn("_prev", prev)
    per_batch = marked.groupBy(date_col).agg(
        F.count_if(F.col("_prev").isNull()).alias("new_keys"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("row_hash"))).alias("changed_keys"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") == F.col("row_hash"))).alias("unchanged_keys"),
    )
    all_dates = rejected_per_batch.select(date_col, "rejected_rows").join(per_batch, date_col, "full_outer").na.fill(
        0, ["rejected_rows", "new_keys", "changed_keys", "unchanged_keys"])
    cum = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    return all_dates.select(
        date_col,
        F.col("rejected_rows").cast("bigint"),
        F.col("new_keys").cast("bigint"),
        F.col("changed_keys").cast("bigint"),
        F.col("unchanged_keys").cast("bigint"),
        (F.coalesce(F.sum("new_keys").over(before), F.lit(0)) - F.col("changed_keys") - F.col("unchanged_keys"))
        .cast("bigint").alias("absent_keys"),
        F.sum(F.col("new_keys") + F.col("changed_keys")).over(cum).cast("bigint").alias("versions_after"),
        F.sum("new_keys").over(cum).cast("bigint").alias("current_after"),
    )


def history(dimension: DataFrame) -> DataFrame:
    """Every version with its 1-based version number, in key and validity order."""
    w = Window.partitionBy(KEY).orderBy("valid_from")
    return dimension.withColumn("version_number", F.row_number().over(w)).orderBy(KEY, "valid_from")


def check_current(dimension: DataFrame) -> DataFrame:
    """Keys without exactly one current version (including keys with none)."""
    return (
        dimension.groupBy(KEY)
        .agg(F.count_if(F.col("is_current")).alias("current_rows"))
        .where(F.col("current_rows") != 1)
    )


def check_zero_length(dimension: DataFrame) -> DataFrame:
    """Versions whose validity interval is empty or inverted."""
    return dimension.where(F.col("valid_from") >= F.col("valid_to")).select(KEY, "valid_from", "valid_to", "is_current")


def overlapping_versions(dimension: DataFrame) -> DataFrame:
    """Ordered pairs (a, b) of different versions of a key whose half-open intervals overlap.

    Output-sensitive sweep instead of a self-join of all pairs per key: versions are numbered in start
    order; a running count of starts earlier than each version's end tells how far its candidates reach,
    so only versions starting inside ``[a.valid_from, a.valid_to)`` are ever paired with ``a``.
    """
    order = Window.partitionBy(KEY).orderBy("valid_from", "valid_to")
    numbered = dimension.select(KEY, "valid_from", "valid_to").withColumn("_idx", F.row_number().over(order))
    # events per key: each start (kind 1) and each end as a query (kind 0, before starts at the same time)
    starts = numbered.select(KEY, F.col("valid_from").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("_q"))
    ends = numbered.select(KEY, F.col("valid_to").alias("_t"), F.lit(0).alias("_kind"), F.col("_idx").alias("_q"))
    ev = Window.partitionBy(KEY).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = (
        starts.unionByName(ends)
        .withColumn("_reach", F.sum("_kind").over(ev))
        .where(F.col("_kind") == 0)
        .select(KEY, F.col("_q").alias("_idx"), "_reach")
    )
    a = numbered.join(reach, [KEY, "_idx"])
    cand = a.where(F.col("_reach") > F.col("_idx")).select(
        KEY,
        F.col("valid_from").alias("a_valid_from"),
        F.col("valid_to").alias("a_valid_to"),
        F.explode(F.sequence(F.col("_idx") + 1, F.col("_reach"))).alias("_idx"),
    )
    b = numbered.select(KEY, "_idx", F.col("valid_from").alias("b_valid_from"), F.col("valid_to").alias("b_valid_to"))
    pairs = cand.join(b, [KEY, "_idx"]).where(
        (F.col("a_valid_from") < F.col("b_valid_to")) & (F.col("b_valid_from") < F.col("a_valid_to"))
    ).select(KEY, "a_valid_from", "a_valid_to", "b_valid_from", "b_valid_to")
    swapped = pairs.select(
        KEY,
        F.col("b_valid_from").alias("a_valid_from"), F.col("b_valid_to").alias("a_valid_to"),
        F.col("a_valid_from").alias("b_valid_from"), F.col("a_valid_to").alias("b_valid_to"),
    )
    return pairs.unionByName(swapped)
