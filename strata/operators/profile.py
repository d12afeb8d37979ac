"""Table profiles: row count and share of all rows per value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pct_half_up(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to 2 decimals, exact (integer arithmetic, no float ties)."""
    scaled = part.cast("bigint") * F.lit(20000) + total
    hundredths = (scaled - F.pmod(scaled, total * 2)) / (total * 2)
    return F.round(hundredths, 0) / F.lit(100.0)


def share_profile(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows and percent of all rows for the ``n`` most frequent values of ``column``.

    The total is a scalar subquery (one row, computed once), so no task has to see every group; NULL counts
    as its own value; ties are broken by the value ascending, NULL last.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return (
        counts.withColumn("pct", pct_half_up(F.col("rows"), total))
        .orderBy(F.col("rows").desc(), F.col(column).asc_nulls_last())
        .limit(n)
        .select(column, "rows", "pct")
    )
