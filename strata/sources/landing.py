"""Landed CSV batches read with every column as text, so one bad value can never change a type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FIELDS = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts", "status", "updated_at"]


def read_landing(spark: SparkSession, path: str, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Headed CSV files under ``path`` with every declared field a nullable string; nothing is rejected.

    Fields bind by position (the header row is skipped, not matched). ``load_date`` comes from a
    ``load_date=YYYY-MM-DD`` folder when present, and ``source_file`` is the file each row came from.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    df = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    file_path = F.col("_metadata.file_path")
    load_date = F.regexp_extract(file_path, r"load_date=(\d{4}-\d{2}-\d{2})", 1)
    return df.select(
        *fields,
        F.when(load_date != "", load_date).cast("date").alias("load_date"),
        file_path.alias("source_file"),
    )
