"""Inspect a folder before an import: which files will be read, which will be skipped, and the uncompressed size.

Nothing is decompressed. The executors walk the folder and read only each archive's central directory, so the cost
scales with the number of files and members, not their size.
"""

import hashlib
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse import storage
from barhouse.lake.state import Manifest
from barhouse.operators.lookup import join_lookup
from barhouse.sources.deliveries import (
    FileKind,
    has_extension,
    is_within_import_depth,
    manifest_key,
)
from barhouse.sources.folder_walk import walk_folder
from barhouse.sources.unpacking import (
    CORRUPT_ARCHIVE_ERRORS,
    list_csv_entries,
    open_file,
)
from barhouse.workspace import checkpointed, checkpoint_with_metrics

# Reading a central directory takes a few small, sequential requests to the object store.
_ARCHIVES_PER_TASK = 500

_PROBED = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "finding": pa.string()}
    | {"csv_members": pa.int64(), "unpacked_bytes": pa.int64(), "digest": pa.string()}
)
_LARGEST_LONG = 2**63 - 1


def inspect_folder(
    spark: SparkSession, folder: str, kind: FileKind, manifest: Manifest | None = None
) -> DataFrame:
    """List all files recursively, including hidden ones, with path, size_bytes and the first matching ``finding``:

    * ``other_type``: the import skips its extension, e.g. an unfinished upload named ``.zip.tmp``
    * ``in_subfolder``: it is nested deeper than the import reads for this kind
    * ``imported``: this version is already in the ``manifest``, so it is not opened
    * ``empty``: it is a zero-byte file
    * ``vanished``: it was listed, but no longer existed when opened
    * ``no_directory``: it is not a valid archive, or is truncated
    * ``no_csv``: it is an archive without CSV members
    * ``ready``: it will be read, though corruption within a member is only detected on import

    Ready files report ``csv_members`` and ``unpacked_bytes``; a plain CSV file counts as one member. If an
    earlier ready archive has CSV members of the same sizes and checksums, ``copy_of`` is the first such path.
    """
    files = walk_folder(spark, folder).withColumn("manifest_key", manifest_key())
    files = (
        manifest.mark(files) if manifest else files.withColumn("recorded", F.lit(False))
    )
    finding = (
        F.when(~has_extension(kind), "other_type")
        .when(~is_within_import_depth(kind), "in_subfolder")
        .when(F.col("recorded"), "imported")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("ready")
    )
    files = files.select("path", "size_bytes", finding.alias("finding"), "uri")
    if kind.zipped:
        return _mark_duplicate_files(_with_archive_metadata(files))
    return files.selectExpr(
        "* EXCEPT (uri)",
        "IF(finding = 'ready', 1L, NULL) AS csv_members",
        "IF(finding = 'ready', size_bytes, NULL) AS unpacked_bytes",
        "string(NULL) AS copy_of",
    )


def inspect_folders(spark: SparkSession, folders: Mapping[FileKind, str]) -> DataFrame:
    """Run ``inspect_folder`` on each file kind's folder and union the results, labelled by ``dataset``."""
    inspections = (
        inspect_folder(spark, folder, kind).select(
            F.lit(kind.dataset).alias("dataset"), "*"
        )
        for kind, folder in folders.items()
    )
    return reduce(DataFrame.unionByName, inspections)


def summarize_inspection(inspection: DataFrame) -> DataFrame:
    """Return the file count, duplicate count, and compressed and uncompressed bytes per finding."""
    return inspection.groupBy("finding").agg(
        F.expr("count(*) AS files"),
        F.expr("count(copy_of) AS copies"),
        F.expr("sum(size_bytes) AS size_bytes"),
        F.expr("try_sum(unpacked_bytes) AS unpacked_bytes"),
    )


def _with_archive_metadata(files: DataFrame) -> DataFrame:
    """Return the files with the ``_PROBED`` schema. Ready files are repartitioned first, as one folder may hold them all."""
    spark = files.sparkSession
    files, metrics = checkpoint_with_metrics(
        files, "count_if(finding = 'ready') AS archives"
    )
    num_partitions = max(
        math.ceil(metrics["archives"] / _ARCHIVES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    probe = partial(_probe_archives, s3_settings=storage.s3_settings(spark))
    probed = (
        files.where("finding = 'ready'")
        .repartition(num_partitions)
        .mapInArrow(probe, from_arrow_schema(_PROBED))
    )
    return checkpointed(probed).unionByName(
        files.where("finding <> 'ready'").drop("uri"), allowMissingColumns=True
    )


def _probe_archives(
    batches: Iterable[pa.RecordBatch], s3_settings: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    def probe_archive(archive: dict) -> dict:
        try:
            with open_file(archive, s3_settings) as file:
                return archive | read_archive_metadata(file)
        except FileNotFoundError:
            return archive | {"finding": "vanished"}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(probe_archive, batch.to_pylist())), _PROBED
        )


def read_archive_metadata(file: BinaryIO) -> dict:
    """Return CSV member metadata from the central directory, or a ``finding`` if there are no members to read."""
    try:
        members = [
            (entry.file_size, entry.CRC)
            for entry in list_csv_entries(zipfile.ZipFile(file))
        ]
    except CORRUPT_ARCHIVE_ERRORS:
        return {"finding": "no_directory"}
    if not members:
        return {"finding": "no_csv"}
    if (unpacked_bytes := sum(size for size, _ in members)) > _LARGEST_LONG:
        return {"finding": "no_directory"}
    digest = hashlib.sha256(repr(members).encode()).hexdigest()
    return {
        "csv_members": len(members),
        "unpacked_bytes": unpacked_bytes,
        "digest": digest,
    }


def _mark_duplicate_files(files: DataFrame) -> DataFrame:
    by_digest = files.where("digest IS NOT NULL").groupBy("digest")
    duplicate_groups = by_digest.agg(
        F.expr("min(path) AS first_path"), F.expr("count(*) AS copies")
    ).where("copies > 1")
    return join_lookup(
        files, duplicate_groups.drop("copies"), ["digest"], "left"
    ).selectExpr("* EXCEPT (digest, first_path)", "nullif(first_path, path) AS copy_of")
