"""Platform logs: usage priced by list price in force, audit reads, lineage edges, file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_FILE_BYTES = 32 * 1024 * 1024


def priced_usage(usage: DataFrame, prices: DataFrame, since: str) -> DataFrame:
    """Usage rows from ``since`` on, each priced by its SKU's price with start <= usage end < price end.

    An equi-join on the SKU with the validity range as a residual; unpriced rows drop out.
    """
    u = usage.where(F.col("usage_date") >= F.lit(since).cast("date"))
    p = prices.select(
        F.col("sku_name").alias("_sku"), "price_start_time", "price_end_time",
        F.col("pricing.default").alias("_unit_price"),
    )
    cond = (
        (F.col("sku_name") == F.col("_sku"))
        & (F.col("price_start_time") <= F.col("usage_end_time"))
        & (F.col("price_end_time").isNull() | (F.col("usage_end_time") < F.col("price_end_time")))
    )
    return u.join(p, cond, "inner")


def cost_by_job(priced: DataFrame, n: int) -> DataFrame:
    """The ``n`` costliest (job, cost centre) pairs; NULL is a group value; cost rounded half up to cents."""
    grouped = priced.groupBy(
        F.col("usage_metadata.job_id").alias("job_id"), F.col("custom_tags.cost_centre").alias("cost_centre")
    ).agg(
        F.sum("usage_quantity").alias("dbus"),
        F.round(F.sum(F.col("usage_quantity") * F.col("_unit_price")), 2).alias("approx_cost"),
    )
    return grouped.orderBy(
        F.col("approx_cost").desc(), F.col("job_id").asc_nulls_last(), F.col("cost_centre").asc_nulls_last()
    ).limit(n)


def recent_reads(log: DataFrame, since: str, table_fragment: str, n: int) -> DataFrame:
    """Newest ``n`` catalog reads of tables whose name contains ``table_fragment``, from ``since`` on."""
    hits = log.where(
        (F.col("service_name") == "unityCatalog")
        & F.col("action_name").isin("getTable", "generateTemporaryTableCredential")
        & F.coalesce(F.col("request_params.full_name_arg").contains(table_fragment), F.lit(False))
        & (F.col("event_date") >= F.lit(since).cast("date"))
    )
    return hits.select(
        "event_id", "event_time", F.col("user_identity.email").alias("who"), "action_name",
        F.col("request_params.full_name_arg").alias("object"), "source_ip_address",
    ).orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(n)


def lineage_edges(log: DataFrame, table: str, n: int) -> DataFrame:
    """Latest time per (source, target, entity type) edge touching ``table``; newest ``n`` edges."""
    touching = log.where((F.col("source_table_full_name") == table) | (F.col("target_table_full_name") == table))
    keys = ["source_table_full_name", "target_table_full_name", "entity_type"]
    return (
        touching.groupBy(*keys).agg(F.max("event_time").alias("last_seen"))
        .orderBy(F.col("last_seen").desc(), *[F.col(k).asc_nulls_last() for k in keys])
        .limit(n)
    )


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """File count, total and mean bytes of the files of the table at ``path``; flags small files.

    Spark lists the files and opens none, so files without rows count too.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("length")
    mean = F.try_divide(F.col("total_bytes"), F.col("file_count"))
    return files.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
    ).select("file_count", "total_bytes", mean.alias("mean_file_bytes"), (mean < SMALL_FILE_BYTES).alias("small_files"))
