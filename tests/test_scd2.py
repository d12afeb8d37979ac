"""Customer dimension on random made-up changes: its promises hold after every batch, and old batches change nothing."""

import random
from datetime import date, timedelta

from strata.operators import dimensions as D
from strata.plans.customers import apply_batches, stored_dimension

COLUMNS = (
    "customer_id string, full_name string, email string, city string, region string, segment string, "
    "updated_at string, batch_date date"
)


def _batches(weeks=4, customers=12):
    random.seed(11)
    city = {}
    for week in range(weeks):
        day = date(2025, 1, 6) + timedelta(weeks=week)
        rows = []
        for number in range(customers):
            if week and random.random() < 0.4:
                continue
            if number not in city or random.random() < 0.5:
                city[number] = random.choice(["Lund", "Visby", "Kiruna", None])
            rows.append((f"id{number}", f"Name {week}", f"n{number}@w{week}.example", city[number], "S", "", f"{day}T05:00:00Z", day))
        yield day, rows


def _rows(dimension):
    return sorted(map(tuple, dimension.collect()), key=str)


def test_history_after_every_batch_and_reruns(spark, scratch):
    expected, done = {}, []
    for day, rows in _batches():
        done.append(spark.createDataFrame(rows, COLUMNS))
        dimension = apply_batches(spark, done[-1], scratch)
        for row in rows:
            history = expected.setdefault(row[0], [])
            if not history or (history[-1][1] or "") != (row[3] or ""):
                history.append((day, row[3]))
        found = {}
        for r in dimension.orderBy("valid_from").collect():
            found.setdefault(r.customer_id, []).append((r.valid_from, r.city))
        assert {k: [(d, c or None) for d, c in v] for k, v in found.items()} == expected
        for check in (D.check_current, D.check_zero_length, D.overlapping_versions):
            assert check(dimension).count() == 0
    before = _rows(stored_dimension(spark, scratch))
    for batch in (*done, done[0]):
        assert _rows(apply_batches(spark, batch, scratch)) == before
    everything = done[0].unionByName(done[1]).unionByName(done[2]).unionByName(done[3])
    assert before == _rows(D.scd2_rebuild(D.prepare_batch(everything)).select(*D.DIM_COLUMNS))


def test_older_batch_after_one_that_opened_no_version(spark, scratch):
    """The later batch only renames a customer; the earlier one must not bring the old name back."""
    weeks = [(date(2025, 1, 6), "Old"), (date(2025, 1, 13), "New")]
    batches = [
        spark.createDataFrame([("id1", name, f"{name}@x.example", "Lund", "S", "", f"{day}T05:00:00Z", day)], COLUMNS) for day, name in weeks
    ]
    for batch in (*batches, batches[0]):
        dimension = apply_batches(spark, batch, scratch)
    assert [(r.full_name, r.valid_from) for r in dimension.collect()] == [("New", date(2025, 1, 6))]
    assert [r.full_name for r in stored_dimension(spark, scratch, "2025-01-10").collect()] == ["Old"]


def test_stopped_batch_is_applied_again(spark, scratch):
    (_, first), (day, second), *_ = _batches()
    batch = spark.createDataFrame(second, COLUMNS)
    apply_batches(spark, spark.createDataFrame(first, COLUMNS), scratch)
    open_versions = stored_dimension(spark, scratch).where("is_current")
    closed, _ = D.apply_batch(open_versions, D.prepare_batch(batch), str(day))
    closed.write.parquet(f"{scratch}/closed/batch_date={day}")  # as if stopped before the open versions were written
    both = spark.createDataFrame([*first, *second], COLUMNS)
    assert _rows(apply_batches(spark, batch, scratch)) == _rows(D.scd2_rebuild(D.prepare_batch(both)).select(*D.DIM_COLUMNS))
