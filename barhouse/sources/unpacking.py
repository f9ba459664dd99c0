"""Parse ZIP or CSV bytes into rows of string cells, a file import step with no built-in Spark equivalent.

Runs inside Spark tasks and buffers a bounded number of records, regardless of archive member size.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barhouse.functions.text import WHITE_SPACE
from barhouse.task_files import locate

CELL_ROWS_SCHEMA = "path string, file_id bigint, member_no int, record_no bigint, header_cells int, cells array<string>"
EMPTY_LINES = ("\n", "\r\n", "\r", "")

_BLOCK_RECORDS = 20_000
_MAX_BUFFERED_RECORDS = 1_500_000
_READ_BYTES = 1 << 20
# Exceptions that reading a corrupt archive can raise.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = re.compile(rf',(?:"({_QUOTED_TEXT})"?)?([^,]*)')
_ends_in_quotes = re.compile(
    rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}'
).fullmatch


def encoding_at(offset: int) -> str:
    """Return the encoding for reading from a byte offset. A byte order mark is only valid at offset 0."""
    return "utf-8" if offset else "utf-8-sig"


def leaves_quotes_open(line: str, in_quotes: bool) -> bool:
    """Return whether a line ends inside a quoted cell, given whether it starts inside one."""
    return (
        bool(_ends_in_quotes('"' + line if in_quotes else line))
        if '"' in line
        else in_quotes
    )


def iter_csv_records(stream: BinaryIO, first_byte: int = 0) -> Iterator[str]:
    """Yield each non-empty raw record from ``first_byte`` on, including the header. An unclosed quote reads to EOF."""
    if first_byte:
        stream.seek(first_byte)
    lines = io.TextIOWrapper(
        stream, encoding=encoding_at(first_byte), errors="replace", newline="\n"
    )
    for line in lines:
        if '"' in line and _ends_in_quotes(line):
            parts = [line]
            for part in lines:
                parts.append(part)
                if not leaves_quotes_open(part, True):
                    break
            yield "".join(parts)
        elif line not in EMPTY_LINES:
            yield line


def _split_quoted(record: str) -> list[str]:
    return [
        quoted.replace('""', '"') + unquoted
        for quoted, unquoted in _CELL.findall("," + record)
    ]


def split_cells(records: list[str | None]) -> pa.Array:
    """Split each record into unquoted, trimmed cells. Only the few records with quotes are split in Python."""
    quoted = [
        _split_quoted(record) if record and '"' in record else None
        for record in records
    ]
    plain = pc.split_pattern(pa.array(records, pa.string()), ",")
    cells = pc.coalesce(pa.array(quoted, plain.type), plain)
    return pa.ListArray.from_arrays(
        cells.offsets, pc.utf8_trim(cells.values, WHITE_SPACE), mask=cells.is_null()
    )


def open_file(piece: Mapping, s3_settings: Mapping[str, str]) -> BinaryIO:
    """Open a file or file split as a binary stream from its ``content``, falling back to its ``uri``.

    An archive split is placed at its original offset, ahead of the ``tail`` containing the central directory. The
    rest of the buffer stays zero-filled and uses no physical memory.
    """
    if piece.get("content") is None:
        file_system, path = locate(piece["uri"], s3_settings)
        return file_system.open_input_file(path)
    if piece.get("tail") is None:
        return io.BytesIO(piece["content"])
    buffer = np.zeros(piece["tail_byte"] + len(piece["tail"]), np.uint8)
    buffer[piece["first_byte"] : piece["end_byte"]] = np.frombuffer(
        piece["content"], np.uint8
    )
    buffer[piece["tail_byte"] :] = np.frombuffer(piece["tail"], np.uint8)
    return pa.BufferReader(buffer)


def list_csv_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the archive entries whose names end in ``.csv`` (case-insensitive)."""
    return [
        entry for entry in archive.infolist() if entry.filename.lower().endswith(".csv")
    ]


def csv_members(
    file: BinaryIO, first_byte: int | None, end_byte: int | None
) -> Iterator[tuple[int, BinaryIO]]:
    """Yield the CSV members starting in a byte range, numbered from 1. Corrupt data is only detected on read."""
    archive = zipfile.ZipFile(file)
    for member_no, entry in enumerate(list_csv_entries(archive), 1):
        offset = entry.header_offset
        if (first_byte is None or offset >= first_byte) and (
            end_byte is None or offset < end_byte
        ):
            yield member_no, io.BufferedReader(archive.open(entry), _READ_BYTES)


class RecordChunk(NamedTuple):
    """Consecutive records from one archive member or plain CSV file."""

    file_index: int
    member_no: int
    first_record_no: int
    header: str
    records: Iterable[str | None]


def _split_chunk(chunk: RecordChunk, size: int) -> Iterator[RecordChunk]:
    """Split a chunk into smaller chunks, each with a list of at most ``size`` records."""
    records = iter(chunk.records)
    record_no = chunk.first_record_no
    while chunk_records := list(islice(records, size)):
        yield chunk._replace(first_record_no=record_no, records=chunk_records)
        record_no += len(chunk_records)


def _read_csv_chunk(
    index: int, file: BinaryIO, piece: dict, s3_settings: Mapping[str, str]
) -> RecordChunk:
    """Read a plain CSV file, a block of an archive member, or a byte range. The header counts as record 0."""
    if not piece.get("records"):
        records = iter_csv_records(file)
        return RecordChunk(
            index,
            piece.get("member_no") or 1,
            piece.get("first_record_no") or 1,
            next(records, ""),
            records,
        )
    with open_file(piece, s3_settings) as header_stream:
        header = next(iter_csv_records(header_stream), "")
    header_count = int(piece["first_record_no"] == 0)
    records = islice(
        iter_csv_records(file, piece["first_byte"]), header_count, piece["records"]
    )
    return RecordChunk(
        index, 1, piece["first_record_no"] + header_count, header, records
    )


def _iter_archive_chunks(
    index: int, file: BinaryIO, piece: dict, size: int
) -> Iterator[RecordChunk]:
    """Yield chunks while decompressing an archive or split. If it is corrupt, end with an error marker (member 0)."""
    try:
        for member_no, member in csv_members(
            file, piece.get("first_byte"), piece.get("end_byte")
        ):
            records = iter_csv_records(member)
            yield from _split_chunk(
                RecordChunk(index, member_no, 1, next(records, ""), records), size
            )
    except CORRUPT_ARCHIVE_ERRORS:
        yield RecordChunk(index, 0, 0, "", [None])


def _read_verified_chunks(
    index: int, file: BinaryIO, piece: dict, size: int
) -> Iterable[RecordChunk]:
    """Read the entire archive before returning its chunks, so a corrupt archive produces only the error marker."""
    buffered_chunks, record_count = [], 0
    for chunk in _iter_archive_chunks(index, file, piece, size):
        if chunk.member_no == 0:
            return [chunk]
        record_count += len(chunk.records)
        if record_count <= _MAX_BUFFERED_RECORDS:
            buffered_chunks.append(chunk)
    # Only archives with an extreme compression ratio exceed the buffer limit and must be decompressed again.
    return (
        buffered_chunks
        if record_count <= _MAX_BUFFERED_RECORDS
        else _iter_archive_chunks(index, file, piece, size)
    )


def iter_file_chunks(
    files: pa.RecordBatch,
    zipped: bool,
    s3_settings: Mapping[str, str],
    size: int,
    streamed: bool = False,
) -> Iterator[RecordChunk]:
    """Yield chunks of at most ``size`` records. If ``streamed``, include chunks read before corruption is detected."""
    for index in range(len(files)):
        (piece,) = files.slice(index, 1).to_pylist()
        with open_file(piece, s3_settings) as file:
            if zipped:
                yield from (
                    _iter_archive_chunks if streamed else _read_verified_chunks
                )(index, file, piece, size)
            else:
                yield from _split_chunk(
                    _read_csv_chunk(index, file, piece, s3_settings), size
                )


def _build_cell_batch(
    files: pa.RecordBatch, chunks: list[RecordChunk]
) -> pa.RecordBatch:
    file_indices, member_nos, first_nos, headers, records = zip(*chunks)
    lengths = list(map(len, records))
    row_file_indices = np.repeat(file_indices, lengths)
    return pa.record_batch(
        {
            "path": files["path"].take(row_file_indices),
            "file_id": files["file_id"].take(row_file_indices),
            "member_no": np.repeat(np.int32(member_nos), lengths),
            "record_no": np.concatenate(
                [first + np.arange(length) for first, length in zip(first_nos, lengths)]
            ),
            "header_cells": np.repeat(
                split_cells(list(headers)).value_lengths(), lengths
            ),
            "cells": split_cells(list(chain.from_iterable(records))),
        }
    )


def unpack(
    batches: Iterable[pa.RecordBatch],
    zipped: bool,
    s3_settings: Mapping[str, str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``path, file_id, content`` into batches matching ``CELL_ROWS_SCHEMA``.

    A plain CSV input may also be a block of a larger file, identified by ``member_no, first_record_no``, or a byte
    range, described by ``uri, first_byte, first_record_no, records``.

    Member and record numbers are 1-based. An unreadable archive produces one row with both set to 0 and null cells.
    """
    for files in batches:
        chunks, buffered_count = [], 0
        for chunk in iter_file_chunks(files, zipped, s3_settings or {}, _BLOCK_RECORDS):
            chunks.append(chunk)
            buffered_count += len(chunk.records)
            if buffered_count >= _BLOCK_RECORDS:
                yield _build_cell_batch(files, chunks)
                chunks, buffered_count = [], 0
        if chunks:
            yield _build_cell_batch(files, chunks)
