"""Invariants on generated rows: deduplication and as-of joins do not depend on partitioning or lose rows."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import orders as O
from strata.operators.joins import join_as_of

ids = st.sampled_from(["O1", " O1", "O2", "O3 ", "", None, "  "])
texts = st.one_of(st.none(), st.sampled_from(["1", "2", "-1", "N/A", "", "2024-04-01T10:00:00Z",
                                               "2024-04-01 09:00", "bad", "2024-04-02"]))
order_rows = st.lists(
    st.tuples(ids, texts, texts, texts, texts, texts, texts, texts, st.sampled_from([date(2024, 4, 1), date(2024, 4, 2)]),
              st.sampled_from(["f1.csv", "f2.csv"])),
    min_size=1, max_size=25,
)
SCHEMA = ("order_id string, customer_id string, product_id string, quantity string, unit_price string, "
          "order_ts string, status string, updated_at string, load_date date, source_file string")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=order_rows, parts=st.integers(min_value=1, max_value=5))
def test_dedupe_latest_is_partitioning_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    a = O.dedupe_latest(df)
    b = O.dedupe_latest(df.repartition(parts))
    assert _sorted(a) == _sorted(b)
    keyed = a.where(~O.blank_order_id()).groupBy("load_date", F.trim("order_id")).count()
    assert keyed.where("count > 1").count() == 0
    blanks = df.where(O.blank_order_id()).count()
    assert a.where(O.blank_order_id()).count() == blanks


versions = st.lists(st.tuples(st.sampled_from(["C1", "C2"]), st.integers(0, 20), st.integers(1, 10)), max_size=6)
facts = st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3", None]), st.integers(0, 40)), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vs=versions, fs=facts)
def test_as_of_join_keeps_every_fact_once_when_versions_do_not_overlap(spark, vs, fs):
    base = date(2024, 1, 1)
    # non-overlapping versions per key: consecutive spans
    spans, ends = [], {}
    for key, _, length in vs:
        start = ends.get(key, 0)
        spans.append((key, base + timedelta(days=start), base + timedelta(days=start + length)))
        ends[key] = start + length
    dim = spark.createDataFrame(spans, "customer_id string, valid_from date, valid_to date")
    fact_rows = [(f"F{i}", k, base + timedelta(days=d)) for i, (k, d) in enumerate(fs)]
    fact = spark.createDataFrame(fact_rows, "order_id string, customer_id string, order_date date")
    joined = join_as_of(fact, dim, "customer_id", "order_date", [])
    assert joined.count() == len(fact_rows)
    for r in joined.collect():
        if r.valid_from is not None:
            assert r.valid_from <= r.order_date < r.valid_to
        else:
            assert not any(k == r.customer_id and s <= r.order_date < e for k, s, e in spans)
