"""File layouts: compaction keeps neighbours together; after Z-order clustering a filter on either column reads few files."""

import random

from strata.operators.layout import compact, files_needed, with_file_number, zorder_by
from strata.plans.customers import fact_zorder_layout


def _files_read(rows, column):
    """Files whose range of ``column`` holds a value, on average over its values."""
    ranges = {}
    for row in rows:
        if row[column] is not None:
            low, high = ranges.get(row.file_no, (row[column], row[column]))
            ranges[row.file_no] = min(low, row[column]), max(high, row[column])
    values = {row[column] for row in rows} - {None}
    return sum(low <= value <= high for value in values for low, high in ranges.values()) / len(values)


def test_either_column_alone_skips_files(spark, scratch):
    random.seed(5)
    rows = [(None if i % 10 == 0 else 7 if i % 3 == 0 else random.randrange(10**15), random.randrange(300), i) for i in range(20_000)]
    table = spark.createDataFrame(rows, "a long, b int, n int")
    zorder_by(table, ["a", "b"], f"{scratch}/curve", files=64)
    found = with_file_number(spark, f"{scratch}/curve").collect()
    assert sorted((r.n, r.a, r.b) for r in found) == [(n, a, b) for a, b, n in rows]
    sizes = [sum(r.file_no == n for r in found) for n in range(64)]
    assert max(sizes) <= len(rows) / 20
    assert _files_read(found, "a") < 20 and _files_read(found, "b") < 20
    table.repartitionByRange(64, "a", "b").write.parquet(f"{scratch}/range")
    assert _files_read(with_file_number(spark, f"{scratch}/range").collect(), "b") > 40


def test_small_and_empty_tables(spark, scratch):
    for name, rows in (("none", []), ("one", [(None, 1)])):
        zorder_by(spark.createDataFrame(rows, "a long, b int"), ["a", "b"], f"{scratch}/{name}", files=4)
        assert with_file_number(spark, f"{scratch}/{name}").count() == len(rows)


def test_sales_fact(spark, sf001):
    found = fact_zorder_layout(spark, sf001).collect()
    assert len({r.order_id for r in found}) == len(found)
    assert {r.file_no for r in found} <= set(range(64))
    assert max(sum(r.file_no == n for r in found) for n in range(64)) <= len(found) / 20
    assert _files_read(found, "customer_key") <= 20 and _files_read(found, "order_date_key") <= 20


def test_compaction_keeps_neighbours_together(spark, scratch):
    spark.range(0, 40_000, 1, 16).selectExpr("id", "sha2(string(id), 256) AS text").write.parquet(f"{scratch}/small")
    target = files_needed(spark, f"{scratch}/small", 1) // 4 + 1
    compact(spark, f"{scratch}/small", f"{scratch}/large", target)
    found = with_file_number(spark, f"{scratch}/large").orderBy("id").collect()
    assert [r.id for r in found] == list(range(40_000))
    sizes = [sum(r.file_no == n for r in found) for n in range(4)]
    assert sum(sizes) == 40_000 and min(sizes) > 5_000
    assert sum(a.file_no != b.file_no for a, b in zip(found, found[1:])) < 40
