"""Utilities for exchanging word-sized records between tasks when Spark's per-row overhead would dominate the cost."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import changes
from barhouse.llm.words import release_unused_memory

Records = dict[str, np.ndarray]
Batches = Iterable[pa.RecordBatch]

TABLE_ROWS = "segment long, sums binary"

_RECORDS_PER_FLUSH = 1 << 18
# Maximum rows emitted per flush, so that rows average at least 32 records.
MAX_FAN_OUT = 1 << 13
_BUCKETS_PER_TASK = 8
_BYTES_PER_TABLE_TASK = 512 << 20
_CELLS_PER_SEGMENT = 1 << 14
_FILTER_WORDS = 1 << 20


def select(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: values[indexer] for name, values in records.items()}


class PackedRecords:
    """A shuffle format that packs many numeric records into each row: a ``bucket`` and one binary column per field.

    Records are partitioned into ``buckets`` numbered from 0. Above ``MAX_FAN_OUT`` buckets, a row would hold only one
    or two records, so each row instead covers a ``span`` of adjacent buckets and an extra shuffle splits the spans.
    """

    def __init__(
        self, fields: Mapping[str, type], buckets: int = 1, span: int | None = None
    ):
        self.fields = dict(fields)
        self.buckets = buckets
        self.span = span or math.ceil(buckets / MAX_FAN_OUT)
        self._columns = self.fields | (
            {"destination": np.uint32} if self.span > 1 else {}
        )
        self.schema = ", ".join(
            ["bucket long", *(f"{name} binary" for name in self._columns)]
        )

    def pack(self, chunks: Iterable[Records]) -> Iterator[pa.RecordBatch]:
        """Pack records into rows within a task. Each record needs a ``bucket`` in addition to its fields."""
        buffer, count = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            count += len(chunk["bucket"])
            if count >= _RECORDS_PER_FLUSH:
                yield self._rows(buffer)
                buffer, count = [], 0
        if count:
            yield self._rows(buffer)

    def _rows(self, chunks: list[Records]) -> pa.RecordBatch:
        buckets = np.concatenate([chunk["bucket"] for chunk in chunks]).astype(np.int64)
        if self.span > 1:
            chunks, buckets = [
                chunk | {"destination": chunk["bucket"]} for chunk in chunks
            ], buckets // self.span
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        bucket_starts = np.flatnonzero(changes(buckets[order]))
        columns = {"bucket": buckets[order[bucket_starts]]}
        for name, dtype in self._columns.items():
            values = np.concatenate(
                [chunk[name] for chunk in chunks], dtype=dtype, casting="unsafe"
            )[order]
            offsets = (np.append(bucket_starts, len(values)) * values.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            columns[name] = pa.Array.from_buffers(
                pa.binary(), len(bucket_starts), buffers
            )
        return pa.record_batch(columns)

    def _records(self, rows: pa.Table | pa.RecordBatch) -> Records:
        return {
            name: np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
            for name, dtype in self._columns.items()
        }

    def per_bucket(
        self, packed_df: DataFrame, func: Callable[[Records], Batches], schema: str
    ) -> DataFrame:
        """Shuffle packed rows and apply ``func`` to each bucket's records. The caller must keep buckets small."""
        num_tasks = max(
            math.ceil(self.buckets / _BUCKETS_PER_TASK),
            packed_df.sparkSession.sparkContext.defaultParallelism,
        )
        if self.span > 1:
            finer_layout = PackedRecords(
                self.fields, self.buckets, math.ceil(self.span / MAX_FAN_OUT)
            )
            return finer_layout.per_bucket(
                self._repacked(packed_df, finer_layout, num_tasks), func, schema
            )

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(self._records(pa.Table.from_batches(batches)))

        # Assign buckets round-robin rather than by hash to spread them evenly across partitions.
        partitioned_df = packed_df.withColumn(
            "bucket", F.col("bucket").cast("int")
        ).repartitionById(num_tasks, "bucket")
        return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)

    def _repacked(
        self, packed_df: DataFrame, layout: "PackedRecords", num_tasks: int
    ) -> DataFrame:
        """Repartition rows by span, salted in proportion to the span size, and repack them in the finer ``layout``."""

        def repack(batches: Batches) -> Iterator[pa.RecordBatch]:
            return layout.pack(
                records | {"bucket": records["destination"]}
                for records in map(self._records, batches)
            )

        salt = F.pmod(F.crc32("destination"), math.ceil(self.span / _BUCKETS_PER_TASK))
        partitioned_df = packed_df.repartition(
            num_tasks, "bucket", salt
        ).sortWithinPartitions("bucket")
        return partitioned_df.mapInArrow(repack, layout.schema)


def table_to_batches(
    table: np.ndarray, first_segment: int = 0
) -> Iterator[pa.RecordBatch]:
    """Serialise an int64 table into ``TABLE_ROWS`` batches within a task, skipping all-zero segments."""
    for segment_id, start in enumerate(
        range(0, len(table), _CELLS_PER_SEGMENT), first_segment
    ):
        if (sums := table[start : start + _CELLS_PER_SEGMENT]).any():
            yield pa.record_batch({"segment": [segment_id], "sums": [sums.tobytes()]})


def sum_tables(partials_df: DataFrame, cells: int) -> np.ndarray:
    """Sum ``TABLE_ROWS`` by segment on the executors, so that the driver collects only one table."""

    def sum_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for segment_id, sums in zip(batch["segment"].to_pylist(), batch["sums"]):
                totals[segment_id] = totals.get(segment_id, 0) + np.frombuffer(
                    sums.as_buffer(), np.int64
                )
        for segment_id, sums in totals.items():
            yield from table_to_batches(sums, segment_id)

    table = np.zeros(cells, np.int64)
    for row in (
        partials_df.select("segment", "sums")
        .repartition("segment")
        .mapInArrow(sum_segments, TABLE_ROWS)
        .collect()
    ):
        table[row.segment * _CELLS_PER_SEGMENT :][:_CELLS_PER_SEGMENT] = np.frombuffer(
            row.sums, np.int64
        )
    release_unused_memory()
    return table


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce into a few large partitions for aggregations that produce a fixed-size table per task.

    Targets three partitions per core or one per 512 MB of input, whichever is greater.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    partitions_by_size = min(input_bytes // _BYTES_PER_TABLE_TASK, 2**31 - 1)
    return df.coalesce(
        max(3 * df.sparkSession.sparkContext.defaultParallelism, partitions_by_size)
    )


def aggregate_to_table(
    df: DataFrame, cells: int, accumulate: Callable[[np.ndarray, Batches], None]
) -> np.ndarray:
    """Fill a table of ``cells`` integers per partition using ``accumulate`` and return the element-wise sum."""

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        table = np.zeros(cells, np.int64)
        accumulate(table, batches)
        return table_to_batches(table)

    return sum_tables(
        coalesce_for_aggregation(df).mapInArrow(aggregate_partition, TABLE_ROWS), cells
    )


class HashFilter:
    """An 8 MB broadcast bitmap (a single-hash Bloom filter) built from a one-column DataFrame of hashes.

    Used before a join to drop rows that cannot match. The false positive rate grows with the number of hashes.
    """

    def __init__(self, hashes_df: DataFrame):
        bit_positions_df = hashes_df.toDF("hash").selectExpr(
            f"shiftright(hash, 6) & {_FILTER_WORDS - 1} AS word",
            "shiftleft(1L, int(hash & 63)) AS bit",
        )
        nonzero_words = (
            bit_positions_df.groupBy("word")
            .agg(F.bit_or("bit").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(_FILTER_WORDS, "<i8")
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bytes = hashes_df.sparkSession.sparkContext.broadcast(
            bitmap.view(np.uint8)
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``hashes``, with possible false positives but no false negatives."""
        hashes = hashes.view(np.int64)
        return (
            (self._bytes.value[(hashes >> 3) & (8 * _FILTER_WORDS - 1)] >> (hashes & 7))
            & 1
        ).astype(bool)
