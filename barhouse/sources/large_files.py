"""Split large files so that multiple tasks can process them in parallel.

An archive is split at the offsets in its ZIP central directory, and each split is decompressed by its own task. A
single member, like a plain file stored inline in a row, can only be read sequentially. Its task therefore only finds
record boundaries and writes the records out in blocks, which downstream tasks parse into cells in parallel.
"""

import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse import storage
from barhouse.operators.sizing import exclude_keys
from barhouse.sources.csv_ranges import compute_record_ranges
from barhouse.sources.unpacking import (
    CELL_ROWS_SCHEMA,
    CORRUPT_ARCHIVE_ERRORS,
    iter_file_chunks,
    unpack,
)
from barhouse.workspace import stored

_SPLITS_SCHEMA = pa.schema(
    {"path": pa.string(), "content": pa.binary(), "tail": pa.binary()}
    | dict.fromkeys(("file_id", "first_byte", "end_byte", "tail_byte"), pa.int64())
)
_BLOCKS_SCHEMA = "path string, file_id bigint, member_no bigint, first_record_no bigint, content binary"


def archive_shares(content: bytes, share_bytes: int) -> Iterator[dict]:
    """Split an archive at member boundaries. Each split has its members' bytes and the central directory (``tail``)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        offsets, directory_offset = (
            sorted(entry.header_offset for entry in archive.infolist()),
            archive.start_dir,
        )
    except CORRUPT_ARCHIVE_ERRORS:
        offsets, directory_offset = [], 0
    if not offsets or offsets[0] < 0 or offsets[-1] >= directory_offset:
        yield {"content": content}
        return
    split_offsets = [
        next(group)
        for _, group in groupby(offsets, lambda offset: offset // share_bytes)
    ]
    for start, end in pairwise([*split_offsets, directory_offset]):
        split = {"first_byte": start, "end_byte": end, "content": content[start:end]}
        yield split | {
            "tail_byte": directory_offset,
            "tail": content[directory_offset:],
        }


def _split_archives(
    batches: Iterable[pa.RecordBatch], share_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (file,) in (
            batch.slice(index, 1).to_pylist() for index in range(len(batch))
        ):
            for split in archive_shares(file["content"], share_bytes):
                yield pa.RecordBatch.from_pylist([file | split], _SPLITS_SCHEMA)


def record_blocks(
    batches: Iterable[pa.RecordBatch],
    zipped: bool,
    block_records: int,
    s3_settings: Mapping[str, str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Convert files or archive splits into blocks: small CSV files that each repeat their member's header.

    A corrupt archive ends with a sentinel block whose ``member_no`` is 0. The caller must drop its earlier blocks.
    """
    for batch in batches:
        for chunk in iter_file_chunks(
            batch, zipped, s3_settings or {}, block_records, streamed=True
        ):
            position = {
                "member_no": [chunk.member_no],
                "first_record_no": [chunk.first_record_no],
            }
            text = chunk.header + "".join(chunk.records) if chunk.member_no else ""
            file_key = {
                name: batch[name].slice(chunk.file_index, 1)
                for name in ("path", "file_id")
            }
            yield pa.record_batch(
                file_key | position | {"content": [text.encode("utf-8-sig")]}
            )


def read_large_file_cells(
    files: DataFrame, zipped: bool, share_bytes: int, block_records: int
) -> DataFrame:
    """Read large files from their ``content`` or ``uri`` into ``CELL_ROWS_SCHEMA``, decompressing each byte once."""
    s3_settings = storage.s3_settings(files.sparkSession)
    inline_files = files.where("uri IS NULL").select("path", "file_id", "content")
    last_split_expr = f"greatest(size_bytes - 1, 0) DIV {share_bytes} AS last_share"
    external_files = files.where("uri IS NOT NULL").selectExpr(
        "path", "file_id", "uri", last_split_expr
    )
    external_files = external_files.selectExpr(
        "*", "explode(sequence(0, last_share)) AS share"
    )
    num_partitions = max(external_files.count(), 1)

    def to_blocks(df: DataFrame) -> DataFrame:
        build_blocks = partial(
            record_blocks,
            zipped=zipped,
            block_records=block_records,
            s3_settings=s3_settings,
        )
        return stored(
            df.mapInArrow(build_blocks, _BLOCKS_SCHEMA),
            "record-blocks",
            rows_per_file=1,
        )

    to_cells = partial(unpack, zipped=False, s3_settings=s3_settings)
    if not zipped:
        ranges = compute_record_ranges(
            external_files.repartition(num_partitions), share_bytes
        ).repartition(num_partitions)
        return (
            to_blocks(inline_files)
            .unionByName(ranges, allowMissingColumns=True)
            .mapInArrow(to_cells, CELL_ROWS_SCHEMA)
        )

    inline_splits = inline_files.mapInArrow(
        partial(_split_archives, share_bytes=share_bytes),
        from_arrow_schema(_SPLITS_SCHEMA),
    )
    external_splits = external_files.repartition(num_partitions).selectExpr(
        "* EXCEPT (share, last_share)",
        f"IF(share > 0, share * {share_bytes}, NULL) AS first_byte",
        f"IF(share < last_share, (share + 1) * {share_bytes}, NULL) AS end_byte",
    )
    splits = stored(inline_splits, "archive-shares", rows_per_file=1).unionByName(
        external_splits, allowMissingColumns=True
    )
    blocks = to_blocks(splits)
    corrupt_files = blocks.where("member_no = 0").select("path", "file_id").distinct()
    cells = exclude_keys(blocks, corrupt_files, corrupt_files.columns).mapInArrow(
        to_cells, CELL_ROWS_SCHEMA
    )
    return cells.unionByName(
        corrupt_files.selectExpr("*", "0 AS member_no", "0L AS record_no"),
        allowMissingColumns=True,
    )
