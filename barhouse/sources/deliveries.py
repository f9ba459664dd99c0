"""Read vendor files as rows of ``file_id, path, size_bytes, mtime_ms, content``.

Files come from an import folder or a delivery log table. ``path`` is relative to the
folder, and ``file_id`` increases with each delivery.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse import storage
from barhouse.functions.text import quoted
from barhouse.operators.sizing import exclude_keys
from barhouse.sources.folder_walk import walk_folder
from barhouse.workspace import limit_listing_parallelism

INLINE_BYTES = 256 << 20
_BYTES_PER_TASK = 16 << 20

# Matches the paths that Spark's file sources skip as metadata or temporary files.
_HIDDEN_PATH = r"(^|/)[._]|\._COPYING_/"


@dataclass(frozen=True)
class FileKind:
    """A vendor file format. Its records hold a symbol, a time and then ``cells``, by position."""

    dataset: str
    extension: str
    cells: tuple[str | None, ...]
    intraday: bool = False
    in_subfolders: bool = False

    @property
    def zipped(self) -> bool:
        return self.extension == "zip"

    @property
    def load_name(self) -> str:
        """The ``source`` recorded in the ingestion log for imports of this kind."""
        return f"{self.dataset}_files"

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(name for name in self.cells if name)


# The column order of each file kind, using the lake's column names. None marks a skipped column.
DAILY_FILES = FileKind(
    "daily",
    "zip",
    (
        "open",
        "high",
        "low",
        "close",
        "volume",
        "amount",
        "adj_factor",
        "pre_close",
        "avg_price",
        "high_limit",
        "low_limit",
        "turnover_rate",
        "amp_rate",
        "quote_rate",
        "is_paused",
        "is_st",
    ),
)
MINUTE_FILES = FileKind(
    "minute",
    "zip",
    (
        "open",
        "high",
        "low",
        "close",
        "adj_factor",
        "volume",
        "amount",
        "turnover_rate",
        "is_paused",
    ),
    intraday=True,
    in_subfolders=True,
)
INDEX_FILES = FileKind(
    "index",
    "csv",
    ("open", "high", "low", "close", "volume", "amount", None, "pre_close"),
)

# Maps lake column names to the file vendor's names where they differ.
VENDOR_NAMES = {"amount": "turnover", "adj_factor": "factor", "pre_close": "prev_close"}


def has_extension(kind: FileKind) -> Column:
    """Check whether ``path`` ends in the kind's extension, ignoring case."""
    return F.col("path").rlike(rf"(?i)\.{kind.extension}\z")


def is_within_import_depth(kind: FileKind) -> Column:
    """Check whether ``path`` is at a directory depth that the kind's importer reads."""
    return F.lit(True) if kind.in_subfolders else ~F.col("path").contains("/")


def filter_importable_files(files: DataFrame, kind: FileKind) -> DataFrame:
    """Keep the files that have the kind's extension, ignoring case, and are within its import depth."""
    return files.filter(has_extension(kind) & is_within_import_depth(kind))


def deduplicate_deliveries(deliveries: DataFrame, file_id_agg: Column) -> DataFrame:
    """Deduplicate deliveries by path, keeping the ``file_id`` selected by the aggregate ``file_id_agg``.

    Duplicates are identified eagerly from paths and ids alone and then filtered out, to avoid shuffling content.
    """
    selected_ids = (
        deliveries.groupBy("path")
        .agg(file_id_agg.alias("picked"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    duplicates = (
        deliveries.select("path", "file_id")
        .join(selected_ids, "path")
        .filter("file_id <> picked")
    )
    return exclude_keys(deliveries, duplicates, ["file_id"])


def get_current_files(deliveries: DataFrame, kind: FileKind) -> DataFrame:
    """Return the latest delivery of each importable path in a delivery log."""
    return deduplicate_deliveries(
        filter_importable_files(deliveries, kind), F.max("file_id")
    )


def read_folder(
    spark: SparkSession, folder: str, kind: FileKind, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """Read the importable files in a folder, using their modification time as ``file_id``.

    A file is opened only if its ``content`` is used, and filters on ``path`` are pushed down to the listing.
    Files larger than ``inline_bytes`` have a ``uri`` instead of content, from which tasks read them in chunks.
    So do hidden files, which Spark's listing skips because a path component starts with ``_`` or ``.``.
    Hidden and empty files are found by walking the folder on the executors.
    """
    storage.require_unicode_names(spark, folder)
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in kind.extension)
    with limit_listing_parallelism(spark):
        files = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter=f"*.{extension_glob}",
            recursiveFileLookup=True,
        )
    prefix = storage.qualify_path(spark, folder).rstrip("/") + "/"
    metadata_exprs = (
        f"substr(url_decode(replace(_metadata.file_path, '+', '%2B')), {len(prefix) + 1}) AS path",
        "length AS size_bytes",
        "unix_millis(modificationTime) AS mtime_ms",
    )
    inline_files = files.filter(f"length BETWEEN 1 AND {inline_bytes}").selectExpr(
        *metadata_exprs, "content", "NULL AS uri"
    )
    large_files = files.filter(f"length > {inline_bytes}").selectExpr(
        *metadata_exprs, "NULL", "_metadata.file_path"
    )

    # Spark's 4 MB open cost per file would otherwise create a task for every few dozen small files.
    all_files = walk_folder(spark, folder, kind.in_subfolders)
    total_bytes = all_files.selectExpr("zeroifnull(sum(size_bytes))").first()[0]
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    listing = (
        inline_files.coalesce(num_partitions)
        .union(large_files.coalesce(num_partitions))
        .filter(f"path NOT RLIKE {quoted(_HIDDEN_PATH)}")
    )

    hidden_or_empty = all_files.filter(
        f"size_bytes = 0 OR path RLIKE {quoted(_HIDDEN_PATH)}"
    )
    content_exprs = (
        "IF(size_bytes = 0, binary(''), NULL)",
        "IF(size_bytes = 0, NULL, uri)",
    )
    listing = listing.union(
        hidden_or_empty.selectExpr("* EXCEPT (uri)", *content_exprs)
    )
    return filter_importable_files(listing.selectExpr("mtime_ms AS file_id", "*"), kind)


def mtime_secs() -> Column:
    """Return a file's modification time, rounded down to whole seconds."""
    return F.expr("(mtime_ms - pmod(mtime_ms, 1000)) DIV 1000")


def manifest_key() -> Column:
    """Return the manifest key of a file version: its tab-separated path, size and modification time."""
    return F.concat_ws("\t", "path", "size_bytes", mtime_secs())
