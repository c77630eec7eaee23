"""A stored message topic as a stream with offsets, read without a broker.

``spark.dataSource.register(StoredTopic)`` makes the format ``stored_topic``
known. Its options are ``path`` (a Parquet table with ``message_offset`` and
``value``), ``startingOffset`` (the first offset to read, 0 if not given) and
``offsetsPerTask`` (how many stored messages one task reads at most).

Spark keeps the last finished offset in the query's checkpoint, so a restarted
query goes on behind it. A query with a new checkpoint replays the topic from
any offset. The path must be one that all workers can open through Arrow: a
shared folder, or a store such as HDFS or S3 that Arrow was built for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

OFFSETS_PER_TASK = 100_000


def open_topic(path: str) -> ds.Dataset:
    if "://" in path or path.startswith("file:"):
        files, path = fs.FileSystem.from_uri(path)
        return ds.dataset(path, filesystem=files, format="parquet")
    return ds.dataset(path, format="parquet")


@dataclass
class StoredMessages(InputPartition):
    """Stored messages with offsets from ``first`` up to, not including, ``end``.

    ``pieces`` says where to look: file, row group, first row and the row behind the last.
    """

    pieces: list[tuple[str, int, int, int]]
    first: int
    end: int


class TopicStream(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.first = int(options.get("startingOffset", 0))
        self.size = int(options.get("offsetsPerTask", OFFSETS_PER_TASK))

    def initialOffset(self) -> dict[str, int]:
        return {"offset": self.first}

    def latestOffset(self) -> dict[str, int]:
        """Behind the last message, found in the files' statistics where they have them."""
        last = self.first - 1
        for fragment in open_topic(self.path).get_fragments():
            for group in fragment.row_groups:
                known = (group.statistics or {}).get("message_offset")
                if known is None:
                    column = fragment.subset(row_group_ids=[group.id]).to_table(columns=["message_offset"])
                    known = {"max": pc.max(column["message_offset"]).as_py()}
                last = max(last, known["max"] if known["max"] is not None else last)
        return {"offset": last + 1}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> Sequence[InputPartition]:
        """Tasks by stored rows, because offsets may have wide gaps and come in any order."""
        tasks: list[StoredMessages] = []
        room = 0
        for fragment in open_topic(self.path).get_fragments():
            for group in fragment.row_groups:
                known = (group.statistics or {}).get("message_offset")
                if known and (known["max"] < start["offset"] or known["min"] >= end["offset"]):
                    continue
                row = 0
                while row < group.num_rows:
                    if not room:
                        tasks.append(StoredMessages([], start["offset"], end["offset"]))
                        room = self.size
                    stop = min(row + room, group.num_rows)
                    tasks[-1].pieces.append((fragment.path, group.id, row, stop))
                    room -= stop - row
                    row = stop
        return tasks

    def read(self, partition: StoredMessages) -> Iterator[pa.RecordBatch]:
        topic = open_topic(self.path)
        for path, group, row, stop in partition.pieces:
            fragment = topic.format.make_fragment(path, topic.filesystem, row_groups=[group])
            at = 0
            for batch in fragment.to_batches(schema=topic.schema, columns=["message_offset", "value"]):
                rows = batch.slice(min(max(row - at, 0), batch.num_rows), max(stop - max(row, at), 0))
                at += batch.num_rows
                offset = rows.column("message_offset")
                rows = rows.filter(pc.and_(pc.greater_equal(offset, partition.first), pc.less(offset, partition.end)))
                if rows.num_rows:
                    yield rows
                if at >= stop:
                    break


class StoredTopic(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stored_topic"

    def schema(self) -> str:
        return "message_offset BIGINT, value STRING"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return TopicStream(self.options)
