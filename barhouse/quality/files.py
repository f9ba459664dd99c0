"""Audits of the import folders."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.numbers import parse_number
from barhouse.functions.text import source_id, trimmed
from barhouse.operators.lookup import join_lookup
from barhouse.sources.deliveries import VENDOR_NAMES, FileKind, manifest_key, mtime_secs
from barhouse.sources.records import read_cells, read_records

FilesByKind = Mapping[FileKind, DataFrame]

_COUNT_COLUMNS = ("files", "unreadable_files", "records", "rows_parsed", "rows_written")


def _union_file_listings(files_by_kind: FilesByKind) -> DataFrame:
    listings = (
        files.selectExpr(
            f"'{kind.dataset}' AS dataset", "path", "size_bytes", "mtime_ms"
        )
        for kind, files in files_by_kind.items()
    )
    return reduce(DataFrame.union, listings)


def read_records_for_checks(files_by_kind: FilesByKind) -> DataFrame:
    """Read the records of all folders, dropping the measures unparsed because no check needs them."""
    records = (
        read_records(files, kind).drop(*kind.measures)
        for kind, files in files_by_kind.items()
    )
    return reduce(DataFrame.unionByName, records)


def source_files(files_by_kind: FilesByKind) -> DataFrame:
    """List each file with its path-safe ``source_id``, flagging id collisions within a dataset."""
    files = _union_file_listings(files_by_kind).withColumns(
        {"mtime_secs": mtime_secs(), "source_id": source_id("path")}
    )
    duplicate_ids = files.groupBy("dataset", "source_id").count().filter("count > 1")
    return join_lookup(
        files, duplicate_ids, ["dataset", "source_id"], "left"
    ).selectExpr(
        "dataset",
        "path",
        "size_bytes",
        "mtime_secs",
        "source_id",
        "count IS NOT NULL AS id_shared",
    )


def compute_import_counts(files_by_kind: FilesByKind) -> DataFrame:
    """Count the rows that an import would read, parse and write: per ``file``, per ``dataset`` and in ``total``.

    The files are unpacked once. One grouping set counts each file's records, and the other finds, for
    each key, the file whose record is kept after deduplication.
    """
    per_archive_datasets = [kind.dataset for kind in files_by_kind if kind.intraday]
    records = read_records_for_checks(files_by_kind).withColumns(
        {
            "file": F.col("path"),
            "valid": F.expr("reason IS NULL"),
            "scope": F.when(F.col("dataset").isin(per_archive_datasets), F.col("path")),
        }
    )
    by_file = ["dataset", "valid", "file"]
    by_key = ["dataset", "valid", "scope", "symbol", "time"]
    groups = records.groupingSets([by_file, by_key], "file", *by_key).agg(
        F.expr("max(path) AS path"),
        F.expr("count(*) AS n"),
        F.expr("count_if(reason = 'archive') AS unreadable"),
    )
    counts = groups.selectExpr(
        "dataset",
        "path",
        "IF(file IS NULL, 0, unreadable) AS unreadable_files",
        "IF(file IS NULL, 0, n - unreadable) AS records",
        "IF(file IS NOT NULL AND valid, n, 0) AS rows_parsed",
        "IF(file IS NULL AND valid, 1, 0) AS rows_written",
    ).unionByName(
        _union_file_listings(files_by_kind).selectExpr("dataset", "path", "1 AS files"),
        allowMissingColumns=True,
    )
    levels_expr = "stack(3, 'file', dataset, path, 'dataset', dataset, NULL, 'total', NULL, NULL) AS (level, dataset, path)"
    default_total = records.sparkSession.sql("SELECT 'total' AS level")
    level_counts = counts.selectExpr(levels_expr, *_COUNT_COLUMNS).unionByName(
        default_total, allowMissingColumns=True
    )
    return level_counts.groupBy("level", "dataset", "path").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
    )


def profile_cells(files_by_kind: FilesByKind) -> DataFrame:
    """Count the cells of each measure that are ``finite``, ``not_finite``, ``junk``, ``empty`` or ``absent``.

    An import silently converts the last three to null, so use this profile to detect a vendor's new
    placeholder value or a shifted column. Records whose cell count differs from the header's are excluded.
    """
    unpivoted_dfs = []
    for kind, files in files_by_kind.items():
        names_by_index = {
            index: VENDOR_NAMES.get(name, name)
            for index, name in enumerate(kind.cells, 2)
            if name
        }
        stack_args = ", ".join(
            f"'{name}', get(cells, {index})" for index, name in names_by_index.items()
        )
        raw_records = read_cells(files, kind).filter("size(cells) = header_cells")
        unpivoted_dfs.append(
            raw_records.selectExpr(
                f"'{kind.dataset}' AS dataset",
                f"stack({len(names_by_index)}, {stack_args}) AS (measure, text)",
            )
        )
    parsed = reduce(DataFrame.union, unpivoted_dfs).withColumn(
        "number", parse_number("text")
    )
    category_expr = """CASE WHEN abs(number) < double('inf') THEN 'finite' WHEN number IS NOT NULL THEN 'not_finite'
                      WHEN text <> '' THEN 'junk' WHEN text = '' THEN 'empty' ELSE 'absent' END AS content"""
    return parsed.groupBy("dataset", "measure", F.expr(category_expr)).agg(
        F.expr("count(*) AS cell_count")
    )


def compare_with_manifest(files: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Compare a folder with a manifest, given as a single-column DataFrame of its lines or keys.

    Each path is ``done``, ``changed`` since its import, ``new``, or an ``orphan`` found only in the manifest.
    """
    manifest_keys = manifest_lines.select(
        trimmed(manifest_lines.columns[0]).alias("key")
    ).filter("key <> ''")
    entries = manifest_keys.selectExpr(
        r"substring_index(key, '\t', 1) AS path", "key", "1 AS lines"
    ).unionByName(
        files.select(
            "path", manifest_key().alias("key"), F.lit(0).alias("lines"), "size_bytes"
        ),
        allowMissingColumns=True,
    )
    per_key = entries.groupBy("path", "key").agg(
        F.expr("sum(lines) AS lines"), F.expr("max(size_bytes) AS size")
    )
    return per_key.groupBy("path").agg(
        F.expr("""CASE WHEN count(size) = 0 THEN 'orphan'
                    WHEN bool_or(size IS NOT NULL AND lines > 0) THEN 'done'
                    WHEN sum(lines) > 0 THEN 'changed' ELSE 'new' END AS state"""),
        F.expr("sum(lines) AS line_count"),
        F.expr("max(size) AS size_bytes"),
    )
