"""Flight feed ingestion: every poll of the custom feed source appended once to the flight table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata.session import ship_package
from strata.sources import feed


def ingest(spark: SparkSession, feed_path: str, table_path: str, checkpoint: str) -> None:
    """Drain the polls available now into the table; the checkpoint keeps the poll offset across restarts."""
    ship_package(spark)
    feed.register(spark)
    states = spark.readStream.format("flight_feed").option("path", feed_path).load()
    q = (
        states.withColumn("_ingested_at", F.current_timestamp())
        .writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
