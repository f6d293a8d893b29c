"""A batched shuffle for records too small and numerous to shuffle as individual Spark rows.

Records are the rows of Arrow tables with a ``bucket`` column. Records with the same destination are
serialized into one compressed payload (``parcel``), and Spark groups payloads by destination
(``stop``). With more buckets than ``fan_out``, payloads would shrink to single records, so the
shuffle runs in multiple stages, routing on one digit of the bucket number at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quietshelf.llm.arrays import release_memory, run_starts

_PAYLOAD_SCHEMA = "stop long, parcel binary"
_BATCH_BYTES = 16 << 20

TableTransform = Callable[[pa.Table], pa.Table]


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(payloads: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(blob.as_buffer(), options=options)
        for blob in payloads["parcel"]
    )
    return pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()


def _batch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            batch = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


@dataclass(frozen=True)
class Exchange:
    """Shuffles records by bucket number, in the range ``[0, buckets)``.

    ``combine`` is a map-side combiner applied before every shuffle stage, so a hot key arrives
    only once from each sender.
    """

    buckets: int
    combine: TableTransform
    fan_out: int = 2048

    @property
    def hops(self) -> int:
        """The number of shuffle stages each record passes through."""
        return len(self._strides())

    def _strides(self) -> list[int]:
        """Return the number of adjacent buckets that share a payload at each stage."""
        strides = [-(-self.buckets // self.fan_out)]
        while strides[-1] > 1:
            strides.append(-(-strides[-1] // self.fan_out))
        return strides

    def _parcels(self, table: pa.Table, stride: int, sender_id: int) -> pa.Table:
        table = self.combine(table).combine_chunks()
        keys = (
            table["bucket"].to_numpy().astype(np.int64) // stride * stride
            + sender_id % stride
        )
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        payloads = [
            _serialize_table(table.take(rows)) for rows in np.split(order, starts)[1:]
        ]
        return pa.table(
            {"stop": keys[order[starts]], "parcel": pa.array(payloads, pa.binary())}
        )

    def _relay(
        self, payloads: DataFrame, func: TableTransform, stride: int
    ) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            result = self._parcels(
                func(_deserialize_tables(group)), stride, group["stop"][0].as_py()
            )
            release_memory()
            return result

        return payloads.groupBy("stop").applyInArrow(repack, _PAYLOAD_SCHEMA)

    def _delivered(self, payloads: DataFrame) -> DataFrame:
        for stride in self._strides()[1:]:
            payloads = self._relay(payloads, lambda table: table, stride)
        return payloads

    def send(
        self, df: DataFrame, map_batch: Callable[[pa.RecordBatch], Iterable[pa.Table]]
    ) -> DataFrame:
        """Apply ``map_batch`` to each batch of rows and return payloads keyed by bucket."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stride = self._strides()[0]
            sender_id = TaskContext.get().partitionId()
            for chunk in _batch_tables(
                table for batch in batches for table in map_batch(batch)
            ):
                yield from self._parcels(chunk, stride, sender_id).to_batches()
            release_memory()

        # Sort for determinism, so a retried task combines the same records.
        sorted_df = df.sortWithinPartitions(*df.columns)
        return self._delivered(sorted_df.mapInArrow(pack, _PAYLOAD_SCHEMA))

    def forward(self, payloads: DataFrame, func: TableTransform) -> DataFrame:
        """Apply ``func`` to each bucket of an earlier exchange and return re-bucketed payloads."""
        return self._delivered(self._relay(payloads, func, self._strides()[0]))


def map_buckets(payloads: DataFrame, func: TableTransform, schema: str) -> DataFrame:
    """Apply ``func`` to the records of one bucket at a time and return the resulting rows."""

    def process_bucket(group: pa.Table) -> pa.Table:
        result = func(_deserialize_tables(group))
        release_memory()
        return result

    return payloads.groupBy("stop").applyInArrow(process_bucket, schema)
