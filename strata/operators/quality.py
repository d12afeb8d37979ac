"""Declarative quality rules: ordered rules compiled into one CASE, reject reasons, per-rule reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKING = "QUARANTINE"
WARNING = "WARN"
REASON_PREFIX = "failed rule: "


@dataclass(frozen=True)
class Rule:
    """A named test every good row passes. A NULL test result counts as a failure.

    ``test`` is a Spark SQL boolean expression string or a function returning a boolean Column (so rules
    can be declared before a session exists). Rules with severity ``WARN`` are reported but never reject a row.
    """

    name: str
    test: Callable[[], Column] | str
    severity: str = BLOCKING

    def passes(self) -> Column:
        t = F.expr(self.test) if isinstance(self.test, str) else self.test()
        return F.coalesce(t, F.lit(False))


def blocking(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.severity == BLOCKING]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first blocking rule a row fails (NULL when it passes them all)."""
    expr = None
    for r in blocking(rules):
        expr = (F.when(~r.passes(), F.lit(r.name)) if expr is None else expr.when(~r.passes(), F.lit(r.name)))
    return expr if expr is not None else F.lit(None).cast("string")


def tag_rejects(df: DataFrame, rules: Sequence[Rule], reason_col: str = "_reject_reason") -> DataFrame:
    """Add ``failed rule: <name>`` for the first blocking rule broken, NULL for passing rows."""
    name = first_failure(rules)
    return df.withColumn(reason_col, F.when(name.isNotNull(), F.concat(F.lit(REASON_PREFIX), name)))


def split_by_quality(df: DataFrame, rules: Sequence[Rule], reason_col: str = "_reject_reason") -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with reason). Both come from one tagged plan."""
    tagged = tag_rejects(df, rules, reason_col)
    passing = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    failing = tagged.where(F.col(reason_col).isNotNull())
    return passing, failing


def quality_report(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]) -> DataFrame:
    """Per group and rule (warnings included): rows failing the rule on its own, and rows checked.

    One aggregation pass computes every rule's count; the result is unpivoted to one row per rule.
    """
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(~r.passes()).alias(f"_f{i}") for i, r in enumerate(rules)]
    wide = df.groupBy(*group_by).agg(*aggs)
    long = wide.unpivot([*group_by, "rows_checked"], [f"_f{i}" for i in range(len(rules))], "_rule", "failed")
    names = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"_f{i}"), F.lit(r.name))])
    sev = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"_f{i}"), F.lit(r.severity))])
    return long.select(
        *group_by,
        names[F.col("_rule")].alias("rule"),
        sev[F.col("_rule")].alias("severity"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("rows_checked").cast("bigint").alias("rows_checked"),
    )
