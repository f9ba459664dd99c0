"""Parse, validate and deduplicate records from vendor files."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY
from barhouse.functions.numbers import all_plain_decimals, parse_number
from barhouse.functions.symbols import has_exchange
from barhouse.functions.times import file_date, file_timestamp
from barhouse.operators.latest import latest_per_key
from barhouse.operators.sizing import spread_if_small
from barhouse.sources.deliveries import MINUTE_FILES, FileKind
from barhouse.sources.large_files import read_large_file_cells
from barhouse.sources.unpacking import CELL_ROWS_SCHEMA, unpack

FILE_ORDER = ("path", "member_no", "record_no")
_DELIVERY = ("file_id", "path")
_RECORD_KEY = (*BAR_KEY, "dataset", "reason", "time_cell", "_reject")

LARGE_FILE_BYTES = 16 << 20
_RECORDS_PER_PIECE = 50_000
# Roughly 130,000 minute records per task.
PACKED_BYTES_PER_TASK = 2 << 20


def read_cells(
    files: DataFrame, kind: FileKind, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read the files' records into ``CELL_ROWS_SCHEMA`` rows of trimmed strings.

    A regular-sized file is unpacked and parsed by the task that reads it. A large file is first split into chunks in
    the shared folder for parallel processing (see ``large_files``). Either way, it is decompressed only once.
    """
    return reduce(
        DataFrame.union,
        _read_cells_by_size(files, kind, large_file_bytes, spread_if_small),
    )


def _read_cells_by_size(
    files: DataFrame,
    kind: FileKind,
    large_file_bytes: int,
    repartition: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Return the cells of regular-sized files, read after ``repartition``, followed by those of any large files."""
    files = (
        files
        if "uri" in files.columns
        else files.selectExpr("*", "string(NULL) AS uri")
    )
    files = files.selectExpr(
        "path", "file_id", "binary(content) AS content", "uri", "size_bytes"
    )
    is_regular = F.expr(f"uri IS NULL AND size_bytes <= {large_file_bytes}")
    cells = repartition(files.filter(is_regular)).mapInArrow(
        partial(unpack, zipped=kind.zipped), CELL_ROWS_SCHEMA
    )
    large_files = files.filter(~is_regular)
    if large_files.isEmpty():
        return [cells]
    return [
        cells,
        read_large_file_cells(
            large_files, kind.zipped, large_file_bytes, _RECORDS_PER_PIECE
        ),
    ]


def read_records(
    files: DataFrame, kind: FileKind, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return one row per CSV record in the files, plus one per unreadable archive.

    Each row has its source location (``dataset, path, file_id, member_no, record_no``), its ``symbol`` and ``time``,
    and the measures for ``kind``, which are null for non-numeric cells. ``reason`` is null for a valid
    record, and otherwise names the first failed check:

    * ``archive``: the file can't be unpacked
    * ``width``: the record has more or fewer cells than its header
    * ``symbol``: the symbol has no exchange
    * ``time``: the time cell doesn't start with a valid date (or timestamp, for minute files)
    """
    return _parse_cells(read_cells(files, kind, large_file_bytes), kind)


def _parse_cells(cells: DataFrame, kind: FileKind) -> DataFrame:
    parse_time = file_timestamp if kind.intraday else file_date
    measures = [
        parse_number(f"get(cells, {i})", "plain").alias(name)
        for i, name in enumerate(kind.cells, 2)
        if name
    ]
    parsed = cells.withColumn(
        "plain", all_plain_decimals(f"slice(cells, 3, {len(kind.cells)})")
    ).select(
        "*",
        parse_time("get(cells, 1)").alias("time"),
        has_exchange("get(cells, 0)").alias("has_exchange"),
        *measures,
    )
    return parsed.selectExpr(
        f"'{kind.dataset}' AS dataset",
        "* EXCEPT (cells, header_cells, plain, has_exchange)",
        "get(cells, 0) AS symbol",
        "get(cells, 1) AS time_cell",
        "array_size(cells) AS cell_count",
        """CASE WHEN cells IS NULL THEN 'archive'
                WHEN size(cells) <> header_cells THEN 'width'
                WHEN NOT has_exchange THEN 'symbol'
                WHEN time IS NULL THEN 'time' END AS reason""",
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records, dropping the columns that are only needed for rejected rows."""
    return records.filter("reason IS NULL").drop(
        "dataset", "reason", "time_cell", "cell_count"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the source location, rejection reason and raw key cells of each rejected row."""
    return records.filter("reason IS NOT NULL").selectExpr(
        "dataset",
        "file_id",
        *FILE_ORDER,
        "reason",
        "cell_count",
        "symbol AS symbol_cell",
        "time_cell",
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each symbol and time, ordered by path, member and position."""
    return latest_per_key(valid_records(records), BAR_KEY, FILE_ORDER)


def deduplicate_records(records: DataFrame, kind: FileKind) -> DataFrame:
    """Deduplicate valid records and keep all rejected rows, with the number of input rows per key in ``copies``.

    The latest record for each symbol and time is kept: per archive for minute files, and across all
    files otherwise. Bars, rejects and counts can all be derived from this one result.
    """
    key_cols = _RECORD_KEY
    order_cols = ["path", "_position"]
    if kind.intraday:
        key_cols = [*key_cols, *_DELIVERY]
        order_cols = ["_position"]
    return latest_per_key(
        _with_dedup_key(records), key_cols, order_cols, F.expr("count(*) AS copies")
    ).drop("_reject", "_position")


def read_deduplicated_minutes(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read minute archives, with the same result as ``read_records`` followed by ``deduplicate_records``.

    Regular-sized archives are repartitioned based on their total size, since a scan would give each task millions of
    records, and are deduplicated by sorting. Tasks then don't buffer the records they unpack, and each series of bars
    stays colocated, which benefits later stages. Only a large archive can have enough key skew to overload a task, so
    only records from large archives are pre-aggregated before the shuffle.
    """
    compressed_bytes = (
        files.filter(f"size_bytes <= {large_file_bytes}")
        .selectExpr("zeroifnull(sum(size_bytes))")
        .first()[0]
    )
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        compressed_bytes // PACKED_BYTES_PER_TASK,
    )
    cells_by_size = _read_cells_by_size(
        files,
        MINUTE_FILES,
        large_file_bytes,
        lambda df: df.repartition(num_partitions, *_DELIVERY),
    )
    regular_df, *large_dfs = (
        _parse_cells(cells, MINUTE_FILES) for cells in cells_by_size
    )
    window = f"OVER (PARTITION BY {', '.join([*_DELIVERY, *_RECORD_KEY])} ORDER BY _position)"
    deduplicated = (
        _with_dedup_key(regular_df)
        .repartition(num_partitions, *_DELIVERY, "symbol")
        .selectExpr(
            "*",
            f"bigint(row_number() {window}) AS copies",
            f"lead(_position) {window} AS _next",
        )
        .filter("_next IS NULL")
        .drop("_reject", "_position", "_next")
    )
    return reduce(
        DataFrame.unionByName,
        (deduplicate_records(records, MINUTE_FILES) for records in large_dfs),
        deduplicated,
    )


def _with_dedup_key(records: DataFrame) -> DataFrame:
    """Add each record's ``_position`` in its file, and make ``_RECORD_KEY`` unique for every rejected row."""
    return records.selectExpr(
        "* EXCEPT (time_cell)",
        "IF(reason IS NULL, NULL, time_cell) AS time_cell",
        "IF(reason IS NULL, NULL, concat_ws('/', path, file_id, member_no, record_no)) AS _reject",
        "(bigint(member_no) << 40) + record_no AS _position",
    )
