"""A topic folder as a Spark stream that starts at any offset of each partition.

The folder holds Parquet files with the log columns. Progress is one offset per partition, as in
Kafka, so a stream can start at the earliest or latest record or at offsets that a consumer
has stored, and a restarted query goes on from the offsets in its checkpoint. Tasks read
whole row groups, each once, so their number follows the records of a topic and not its offsets,
which may have gaps of any length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LOG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
_RECORD = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary()),
])
EARLIEST, LATEST = "earliest", "latest"
OFFSETS_PER_TASK = 100_000


class RowGroups(InputPartition):
    """Row groups to read, and for each partition in them the first offset wanted and the one to stop before."""

    def __init__(self, groups: list[ds.ParquetFileFragment], wanted: dict[int, tuple[int, int]]) -> None:
        self.groups, self.wanted = groups, wanted


class TopicReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.topic = options["path"], options["topic"]
        self.starting = options.get("startingoffsets", EARLIEST)
        self.per_task = int(options.get("offsetspertask", OFFSETS_PER_TASK))
        self.bounds: dict[int, tuple[int, int]] = {}
        self.groups: list[tuple[ds.ParquetFileFragment, int, dict[int, tuple[int, int]]]] = []  # with records and bounds
        self.seen: set[str] = set()

    def _read_bounds(self) -> None:
        """Take the first and last offset of each partition from files that came since the last look.

        Footers tell them for row groups of one partition; of others two columns are read.
        """
        for fragment in ds.dataset(self.path, format="parquet").get_fragments():
            if fragment.path in self.seen:
                continue
            for number, group in enumerate(fragment.split_by_row_group()):
                footer = fragment.metadata.row_group(number)
                columns = [footer.column(k) for k in range(footer.num_columns)]
                stats = {c.path_in_schema: c.statistics for c in columns if c.path_in_schema in ("topic", "partition", "offset") and c.is_stats_set}
                whole = lambda name: name in stats and stats[name].has_min_max and stats[name].min == stats[name].max
                if whole("topic") and stats["topic"].min != self.topic:
                    continue
                held: dict[int, tuple[int, int]] = {}
                if whole("topic") and whole("partition") and "offset" in stats:
                    _widen(held, stats["partition"].min, stats["offset"].min, stats["offset"].max + 1)
                else:
                    for batch in group.to_batches(columns=["partition", "offset"], filter=ds.field("topic") == self.topic):
                        found = pa.Table.from_batches([batch]).group_by("partition").aggregate([("offset", "min"), ("offset", "max")])
                        for row in found.to_pylist():
                            _widen(held, row["partition"], row["offset_min"], row["offset_max"] + 1)
                for partition, (first, end) in held.items():
                    _widen(self.bounds, partition, first, end)
                self.groups.append((group, footer.num_rows, held))
            self.seen.add(fragment.path)

    def initialOffset(self) -> dict:
        self._read_bounds()
        given = json.loads(self.starting) if self.starting not in (EARLIEST, LATEST) else {}
        at = 1 if self.starting == LATEST else 0
        return {str(p): max(int(given.get(str(p), bounds[at])), bounds[0]) for p, bounds in self.bounds.items()}

    def latestOffset(self) -> dict:
        self._read_bounds()
        return {str(p): latest for p, (_, latest) in self.bounds.items()}

    def partitions(self, start: dict, end: dict) -> list[RowGroups]:
        if not self.seen:  # a restarted query first repeats the batch it stopped in
            self._read_bounds()
        # A partition that came up after the start is read from its first record.
        wanted = {int(p): (start.get(p, self.bounds.get(int(p), (0, 0))[0]), stop) for p, stop in end.items()}
        tasks: list[RowGroups] = []
        room = 0
        for group, records, held in self.groups:
            new = {p: wanted[p] for p, (first, stop) in held.items() if p in wanted and first < wanted[p][1] and stop > wanted[p][0]}
            if not new:
                continue
            if not tasks or records > room:
                tasks.append(RowGroups([], {}))
                room = self.per_task
            tasks[-1].groups.append(group)
            tasks[-1].wanted.update(new)
            room -= records
        return tasks

    def read(self, partition: RowGroups) -> Iterator[pa.RecordBatch]:
        numbers = pa.array(partition.wanted, pa.int32())
        firsts, ends = (pa.array([w[k] for w in partition.wanted.values()], pa.int64()) for k in (0, 1))
        for group in partition.groups:
            for batch in group.to_batches(columns=_RECORD.names, filter=ds.field("topic") == self.topic, use_threads=False):
                batch = batch.cast(_RECORD)
                at = pc.index_in(batch["partition"], value_set=numbers)
                yield batch.filter(pc.and_(pc.greater_equal(batch["offset"], firsts.take(at)), pc.less(batch["offset"], ends.take(at))))


def _widen(bounds: dict[int, tuple[int, int]], partition: int, first: int, end: int) -> None:
    low, high = bounds.get(partition, (first, end))
    bounds[partition] = min(low, first), max(high, end)


class TopicSource(DataSource):
    """``spark.readStream.format("topic_folder")``; see ``topic_stream`` for the options."""

    @classmethod
    def name(cls) -> str:
        return "topic_folder"

    def schema(self) -> str:
        return LOG_SCHEMA

    def streamReader(self, schema) -> TopicReader:
        return TopicReader({k.lower(): v for k, v in self.options.items()})


def topic_stream(
    spark: SparkSession, path: str, topic: str, start: str | dict[int, int] = EARLIEST, offsets_per_task: int = OFFSETS_PER_TASK
) -> DataFrame:
    """The records of ``topic`` in a folder as a stream, from ``start`` on.

    ``start`` is ``earliest``, ``latest`` or the first offset to read of each partition; an
    offset before the first record means that record, and partitions not named are read from
    their first record. It holds for the first run of a query only, later ones go on from
    their checkpoint. A task reads row groups of up to ``offsets_per_task`` records together, or
    one larger row group. ``path`` must be one that Python opens on every executor: a shared
    mount, or an address of an object store or HDFS that PyArrow reads.
    """
    spark.dataSource.register(TopicSource)
    starting = start if isinstance(start, str) else json.dumps({str(p): int(o) for p, o in start.items()})
    reader = spark.readStream.format(TopicSource.name()).option("path", path).option("topic", topic)
    return reader.option("startingOffsets", starting).option("offsetsPerTask", offsets_per_task).load()
