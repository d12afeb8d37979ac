"""Platform jobs over billing, audit and lineage logs, the flight feed and table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import platform as PL
from strata.session import ensure_utc, read_table, table_path

TODAY_USAGE = "2024-04-01"
TODAY_ACCESS = "2024-03-31"


def usage_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty costliest job and cost-centre pairs over the thirty days before 2024-04-01."""
    ensure_utc(spark)
    since = F.date_sub(F.lit(TODAY_USAGE).cast("date"), 30)
    since_text = spark.range(1).select(since.cast("string")).first()[0]
    priced = PL.priced_usage(read_table(spark, data_dir, "usage_records"), read_table(spark, data_dir, "sku_prices"),
                             since_text)
    return PL.cost_by_job(priced, 20)


def recent_access(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return PL.recent_reads(read_table(spark, data_dir, "access_log"), "2024-03-24", "dim_customer", 50)


def lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return PL.lineage_edges(read_table(spark, data_dir, "lineage_log"), "prod.gold.fact_orders", 20)


def flights_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    states = read_table(spark, data_dir, "flight_states")
    return states.agg(
        F.count(F.lit(1)).alias("num_events"),
        F.count_distinct("icao24").alias("distinct_aircraft"),
        F.max("velocity").alias("max_velocity"),
    )


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """File statistics of the landed trade table."""
    path = table_path(data_dir, "trade_events")
    return PL.file_stats(spark, path).select(F.lit(path).alias("table_path"), "*")


FLIGHTS_STATS_SQL = """
SELECT count(*) AS num_events, count(DISTINCT icao24) AS distinct_aircraft, max(velocity) AS max_velocity
FROM flight_states"""
