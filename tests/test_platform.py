"""Platform log jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators.layout import cluster_by
from strata.operators.platform import cost_by_job, file_stats, priced_usage
from strata.plans import platform as PL
from tests.compare import assert_same

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flight_statistics_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(PL.flights_stats(spark, data_dir), data_dir, PL.FLIGHTS_STATS_SQL, ordered=False)


def test_usage_is_priced_by_the_price_in_force(spark):
    """Made-up prices: 2 until noon of 5 May, then 3; usage that ends at noon already costs 3."""
    usage = spark.sql(
        """SELECT * FROM VALUES
        ('s', timestamp'2024-05-05 11:59:59', date'2024-05-05', 1.5D, named_struct('job_id', 'j'), named_struct('cost_centre', 'c')),
        ('s', timestamp'2024-05-05 12:00:00', date'2024-05-05', 10D, named_struct('job_id', 'j'), named_struct('cost_centre', 'c')),
        ('s', timestamp'2024-05-04 12:00:00', date'2024-05-04', 99D, named_struct('job_id', 'j'), named_struct('cost_centre', 'c')),
        ('s', timestamp'2024-05-06 12:00:00', date'2024-05-06', 20D, named_struct('job_id', null), named_struct('cost_centre', 'c')),
        ('none', timestamp'2024-05-06 12:00:00', date'2024-05-06', 1D, named_struct('job_id', 'x'), named_struct('cost_centre', 'c'))
        AS t(sku_name, usage_end_time, usage_date, usage_quantity, usage_metadata, custom_tags)"""
    )
    prices = spark.sql(
        """SELECT * FROM VALUES
        ('s', timestamp'2024-01-01 00:00:00', timestamp'2024-05-05 12:00:00', named_struct('default', 2D)),
        ('s', timestamp'2024-05-05 12:00:00', null, named_struct('default', 3D))
        AS t(sku_name, price_start_time, price_end_time, pricing)"""
    )
    found = cost_by_job(priced_usage(usage, prices, "2024-05-05"), 5).collect()
    assert [tuple(r) for r in found] == [(None, "c", 20.0, 60.0), ("j", "c", 11.5, 33.0)]


def test_newest_reads_and_lineage_edges_come_first(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    reads = PL.recent_access(spark, data_dir).collect()
    assert 0 < len(reads) <= 50 and [r.event_time for r in reads] == sorted((r.event_time for r in reads), reverse=True)
    edges = PL.lineage_summary(spark, data_dir).collect()
    assert len({tuple(e)[:3] for e in edges}) == len(edges) > 0


def test_file_profile_counts_files_without_rows(spark, scratch):
    path = scratch + "/table"
    spark.range(30).repartition(3).write.parquet(path)
    spark.range(0).write.mode("append").parquet(path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    size = sum(os.path.getsize(os.path.join(path, f)) for f in files)
    assert len(files) == 4
    assert tuple(file_stats(spark, path).first()) == (4, size, size / 4, True)


def test_clustered_files_hold_separate_ranges(spark, scratch):
    path = scratch + "/clustered"
    rows = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("id"))
    cluster_by(rows, ["id"], path, target_bytes=20_000)
    files = (
        spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .orderBy("low").collect()
    )
    assert len(files) > 2 and all(a.high < b.low for a, b in zip(files, files[1:]))
    assert spark.read.parquet(path).distinct().count() == 20_000
