"""Aggregates over gold window metrics that feed the market dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def market_totals(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.sum("trade_count").cast("bigint").alias("total_trades"),
        F.sum("gross_value").alias("gross_value"),
        F.sum("buy_value").alias("buy_value"),
        F.sum("sell_value").alias("sell_value"),
    )


def activity_by_minute(gold: DataFrame) -> DataFrame:
    return gold.groupBy(F.date_trunc("minute", "window_start").alias("minute")).agg(
        F.sum("gross_value").alias("gross_value")
    )


def window_symbol_table(gold: DataFrame) -> DataFrame:
    return gold.groupBy("window_start", "symbol").agg(
        F.sum("trade_count").cast("bigint").alias("trade_count"),
        F.sum("gross_value").alias("gross_value"),
        F.sum("buy_value").alias("buy_value"),
        F.sum("sell_value").alias("sell_value"),
    )


def filter_facets(gold: DataFrame, date_from: str, date_to: str, symbols: Sequence[str]) -> DataFrame:
    """For each facet value, how many gold rows pass the *other* filter (so the facet shows what is reachable)."""
    day = F.to_date("window_start")
    in_dates = day.between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    in_symbols = F.coalesce(F.col("symbol").isin(*symbols), F.lit(False))
    by_symbol = gold.groupBy("symbol").agg(F.count_if(in_dates).alias("matching_rows")).select(
        F.lit("symbol").alias("facet"), F.col("symbol").alias("value"), "matching_rows"
    )
    by_date = gold.groupBy(F.date_format(day, "yyyy-MM-dd").alias("value")).agg(
        F.count_if(in_symbols).alias("matching_rows")
    ).select(F.lit("date").alias("facet"), "value", "matching_rows")
    return by_symbol.unionByName(by_date)


def top_symbols(gold: DataFrame, measure: str, out_name: str, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the greatest summed ``measure``; ties by symbol, NULL last."""
    summed = gold.groupBy("symbol").agg(F.sum(measure).alias(out_name))
    if measure == "trade_count":
        summed = summed.withColumn(out_name, F.col(out_name).cast("bigint"))
    return summed.orderBy(F.col(out_name).desc(), F.col("symbol").asc_nulls_last()).limit(n)


def buy_sell_union(gold: DataFrame) -> DataFrame:
    """Two labelled rows per symbol (Buy and Sell totals) from one aggregation pass."""
    per_symbol = gold.groupBy("symbol").agg(
        F.sum("buy_value").alias("Buy"), F.sum("sell_value").alias("Sell")
    )
    return per_symbol.unpivot("symbol", ["Buy", "Sell"], "side_type", "total_value")


def sorted_windows(gold: DataFrame) -> DataFrame:
    return gold.orderBy(F.col("window_start").asc(), F.col("symbol").asc_nulls_last())


def rollup(silver: DataFrame) -> DataFrame:
    """Trades, distinct accounts and value for every combination of day, symbol and side, subtotals and total included.

    ``level`` names the columns that a row is grouped by; the others are NULL. Trades are summed per account first, so
    that only those sums are repeated for the eight levels.
    """
    columns = ["day", "symbol", "side"]
    accounts = silver.groupBy(F.to_date("event_time").alias("day"), "symbol", "side", "account_id").agg(
        F.count("*").alias("trades"), F.sum("trade_value").alias("value")
    )
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]
    level = F.concat_ws("+", *names)
    return accounts.cube(*columns).agg(
        F.when(F.grouping_id() == 7, F.lit("total")).otherwise(level).alias("level"),
        F.sum("trades").alias("trade_count"), F.count_distinct("account_id").alias("accounts"), F.sum("value").alias("gross_value"),
    ).select("level", *columns, "trade_count", "accounts", "gross_value")
