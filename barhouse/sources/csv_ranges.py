"""Split large uncompressed CSV files on record boundaries, so that tasks can read one file in parallel.

A line feed ends a record only outside quotes, and a task can't tell whether its split starts in a quoted field. Each
split is therefore scanned for both quote states, and a sequential pass from the first split picks the correct scans.
"""

import io
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barhouse import storage
from barhouse.sources.unpacking import (
    EMPTY_LINES,
    encoding_at,
    leaves_quotes_open,
    open_file,
)

_FILE_COLUMNS = ["path", "file_id", "uri"]
_SCANS_SCHEMA = (
    "surveys array<struct<in_quotes boolean, first_byte bigint, records bigint>>"
)
_RANGES_SCHEMA = "path string, file_id bigint, uri string, first_byte bigint, first_record_no bigint, records bigint"
_READ_BYTES = 1 << 20


@dataclass
class SplitScan:
    """The number of ``records`` starting in a split, the first one's offset, and whether the split ends ``in_quotes``."""

    in_quotes: bool
    first_byte: int = 0
    records: int = 0


def scan_split(file: BinaryIO, start: int, end: int) -> tuple[SplitScan, SplitScan]:
    """Scan the lines that begin in byte range ``[start, end)`` for both initial states: outside and inside quotes."""
    file.seek(max(start - 1, 0))
    reader = io.BufferedReader(file, _READ_BYTES)
    scans = (SplitScan(False), SplitScan(True))
    offset = start - 1 + len(reader.readline()) if start else 0
    while offset < end and (raw_line := reader.readline()):
        line = raw_line.decode(encoding_at(offset), "replace")
        for scan in scans:
            if not scan.in_quotes and line not in EMPTY_LINES:
                scan.first_byte = scan.first_byte if scan.records else offset
                scan.records += 1
            scan.in_quotes = leaves_quotes_open(line, scan.in_quotes)
        offset += len(raw_line)
    return scans


def resolve_split_ranges(
    split_scans: Iterable[tuple[SplitScan, SplitScan]],
) -> Iterator[dict]:
    """Yield the record range for each split of a file in which a record starts. The header is record 0."""
    in_quotes, record_no = False, 0
    for unquoted_scan, quoted_scan in split_scans:
        scan = quoted_scan if in_quotes else unquoted_scan
        if scan.records:
            yield {
                "first_byte": scan.first_byte,
                "first_record_no": record_no,
                "records": scan.records,
            }
        in_quotes = scan.in_quotes
        record_no = record_no + scan.records


def compute_record_ranges(splits: DataFrame, share_bytes: int) -> DataFrame:
    """Convert rows of ``path, file_id, uri`` and ``share`` (zero-based split index) into the ranges that ``unpack`` reads.

    Only a file's scan results are shuffled to a single task: a few numbers per split of ``share_bytes`` bytes.
    """
    s3_settings = storage.s3_settings(splits.sparkSession)
    (scans_field,), ranges_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_SCANS_SCHEMA, _RANGES_SCHEMA)
    )

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, split in enumerate(batch.to_pylist()):
                with open_file(split, s3_settings) as file:
                    scans = scan_split(
                        file,
                        split["share"] * share_bytes,
                        (split["share"] + 1) * share_bytes,
                    )
                yield batch.take([index]).append_column(
                    scans_field, pa.array([list(map(asdict, scans))], scans_field.type)
                )

    def resolve_file_ranges(file_scans: pa.Table) -> pa.Table:
        rows = file_scans.sort_by("share").to_pylist()
        ranges = resolve_split_ranges(
            tuple(SplitScan(**scan) for scan in row["surveys"]) for row in rows
        )
        return pa.Table.from_pylist(
            [rows[0] | record_range for record_range in ranges], ranges_schema
        )

    splits = splits.select(*_FILE_COLUMNS, "share")
    scanned = splits.mapInArrow(
        scan_batches, f"{splits.schema.toDDL()}, {_SCANS_SCHEMA}"
    )
    return scanned.groupBy(_FILE_COLUMNS).applyInArrow(
        resolve_file_ranges, _RANGES_SCHEMA
    )
