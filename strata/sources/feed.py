"""A custom streaming source for polled aircraft states, registered under the name ``flight_feed``.

The feed is a folder in which every poll lands whole, as a sub-folder ``poll_id=N`` with Parquet files. The offset is the
set of polls delivered so far, written as ranges of ids, so a poll that lands late is still delivered, and none is
delivered twice. New polls are dealt over a bounded number of input partitions; a task reads the folders of its polls alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FLIGHT_SCHEMA = (
    "poll_id bigint, polled_at timestamp, icao24 string, callsign string, origin_country string, "
    "time_position bigint, last_contact bigint, longitude double, latitude double, baro_altitude double, "
    "on_ground boolean, velocity double, true_track double, vertical_rate double, squawk string"
)
FIELDS = [f.strip().split(" ")[0] for f in FLIGHT_SCHEMA.split(",")]


_ARROW_TYPES = {
    "bigint": pa.int64(), "timestamp": pa.timestamp("us", tz="UTC"), "string": pa.string(), "double": pa.float64(),
    "boolean": pa.bool_(),
}
ARROW_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (f.split() for f in FLIGHT_SCHEMA.split(","))])


def id_ranges(ids: Iterable[int]) -> list[list[int]]:
    """Sorted, closed ranges that hold exactly the given ids."""
    ranges: list[list[int]] = []
    for i in sorted(ids):
        if ranges and i == ranges[-1][1] + 1:
            ranges[-1][1] = i
        else:
            ranges.append([i, i])
    return ranges


def ids_in(ranges: list[list[int]]) -> set[int]:
    return {i for low, high in ranges for i in range(low, high + 1)}


#: Input partitions of a micro-batch, at most. Polls are small, and a task for each would cost more than reading it.
MOST_PARTITIONS = 200


class PollPartition(InputPartition):
    def __init__(self, poll_ids: list[int]):
        self.poll_ids = poll_ids


class FlightFeedReader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {"polls": []}

    def latestOffset(self) -> dict:
        files, root = pafs.FileSystem.from_uri(self.path)
        names = [f.base_name for f in files.get_file_info(pafs.FileSelector(root))]
        return {"polls": id_ranges(int(n.removeprefix("poll_id=")) for n in names if n.startswith("poll_id="))}

    def partitions(self, start: dict, end: dict) -> list[PollPartition]:
        new = sorted(ids_in(end["polls"]) - ids_in(start["polls"]))
        return [PollPartition(new[i::MOST_PARTITIONS]) for i in range(min(len(new), MOST_PARTITIONS))]

    def read(self, partition: PollPartition) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(self.path)
        polls = ((i, found) for i in partition.poll_ids for found in files.get_file_info(pafs.FileSelector(f"{root}/poll_id={i}")))
        for poll_id, found in polls:
            if not found.path.endswith(".parquet"):
                continue
            with files.open_input_file(found.path) as source:
                for batch in pq.ParquetFile(source).iter_batches():
                    ids = pa.repeat(pa.scalar(poll_id, pa.int64()), batch.num_rows)
                    columns = [ids if f.name == "poll_id" else batch.column(f.name).cast(f.type) for f in ARROW_SCHEMA]
                    yield pa.RecordBatch.from_arrays(columns, schema=ARROW_SCHEMA)

    def commit(self, end: dict) -> None:
        pass


class FlightFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return "flight_feed"

    def schema(self) -> str:
        return FLIGHT_SCHEMA

    def streamReader(self, schema):
        return FlightFeedReader(self.options["path"])


def register(spark) -> None:
    spark.dataSource.register(FlightFeed)
