"""The flight feed over a small landing folder with made-up aircraft states."""

from __future__ import annotations

from datetime import datetime

from strata.sources import feed
from strata.sources.feed import FLIGHT_SCHEMA, id_ranges, ids_in
from strata.streaming import flights


def test_ranges_hold_exactly_the_ids():
    assert id_ranges([5, 1, 2, 9, 3]) == [[1, 3], [5, 5], [9, 9]]
    assert ids_in([[1, 3], [5, 5], [9, 9]]) == {1, 2, 3, 5, 9}
    assert id_ranges([]) == []


def test_many_polls_share_a_bounded_number_of_partitions():
    parts = feed.FlightFeedReader("unused").partitions({"polls": [[1, 10]]}, {"polls": [[1, 5000]]})
    assert len(parts) == feed.MOST_PARTITIONS and sorted(i for p in parts for i in p.poll_ids) == list(range(11, 5001))


def test_a_late_poll_is_delivered_once_after_a_restart(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "flights", "checkpoint"))

    def land(*polls):
        rows = [(p, datetime(2024, 3, 4, 8, p), icao, None, "Norway", None, 1, 1.5, None, None, False, 200.0, None, None,
                 None) for p in polls for icao in ("a1", "a1", "b2")]
        spark.createDataFrame(rows, FLIGHT_SCHEMA).write.mode("append").partitionBy("poll_id").parquet(landing)

    def delivered():
        flights.ingest(spark, landing, table, checkpoint)
        return sorted((r.poll_id, r.polled_at.minute, r.icao24) for r in spark.read.parquet(table).collect())

    land(1, 3)
    assert delivered() == [(p, p, i) for p in (1, 3) for i in ("a1", "a1", "b2")]
    land(2, 4)  # poll 2 comes after poll 3 was delivered
    assert delivered() == [(p, p, i) for p in (1, 2, 3, 4) for i in ("a1", "a1", "b2")]
    assert len(delivered()) == 12
