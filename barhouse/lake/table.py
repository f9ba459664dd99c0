"""Read and write the lake's tables.

Files are never modified in place. Writes use Spark's dynamic partition overwrite to stage and then replace
whole partitions, leaving all other partitions unchanged. Each table supports only one writer at a time.
"""

import io
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barhouse import storage
from barhouse.errors import LayoutError, require_positive
from barhouse.lake.comparison import RowRole, compare, with_role
from barhouse.lake.distribution import (
    TASK_COLUMN,
    WriteSize,
    Written,
    repartition_for_write,
    measure,
    count_partition_rows,
    get_task_local_key,
)
from barhouse.lake.layouts import BAR_LAYOUTS, Layout
from barhouse.lake.recovery import finish_interrupted_swaps
from barhouse.operators.latest import top_per_key
from barhouse.operators.sizing import is_in_keys, listed_keys, filter_by_keys, semi_join
from barhouse.workspace import (
    cached,
    checkpointed,
    checkpoint_with_metrics,
    new_temp_location,
    limit_listing_parallelism,
)

PartitionFilter = Mapping[str, Iterable[str] | None]

ROW_GROUP_ROWS = 131_072

_FORMAT_OPTIONS = {
    "parquet": {
        "compression": "snappy",
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    },
    "json": {
        "ignoreNullFields": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


def _build_partition_glob(column: str, values: Iterable[str] | None) -> str:
    if values is None:
        return f"{column}=*"
    # Spark escapes special characters in partition directory names, so match them with a wildcard.
    value_globs = sorted({re.sub("[^A-Za-z0-9-]+", "*", value) for value in values})
    return column + "={" + ",".join(value_globs) + "}"


@dataclass(frozen=True)
class Table:
    """A table with Hive-style partitioning, stored according to its ``layout``."""

    spark: SparkSession
    location: str
    layout: Layout

    def exists(self) -> bool:
        """Return whether the table has at least one partition."""
        return any(
            "=" in name for name in storage.iter_entry_names(self.spark, self.location)
        )

    def stored_partitioning(self) -> tuple[str, ...]:
        """Infer the partition columns from the first stored partition. Return an empty tuple if it has no files."""
        path, partition_cols = self.location, []
        while "=" in (
            name := next(
                (
                    n
                    for n in storage.iter_entry_names(self.spark, path)
                    if n[0] not in "._"
                ),
                "",
            )
        ):
            path += f"/{name}"
            partition_cols.append(name.partition("=")[0])
        return tuple(partition_cols) if name else ()

    def check_layout(self) -> None:
        """Raise ``LayoutError`` if the stored partitioning does not match the layout."""
        if (partition_cols := self.stored_partitioning()) not in (
            (),
            self.layout.partition_by,
        ):
            raise LayoutError(
                f"{self.location} is partitioned by {partition_cols}, not by {self.layout.partition_by}"
            )

    def leading_values(self) -> list[str]:
        """Return the first partition column's values as strings, listing only the table's root directory."""
        prefix = f"{self.layout.partition_by[0]}="
        names = storage.iter_entry_names(self.spark, self.location)
        return sorted(
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def pattern(self, partition_filter: PartitionFilter | None = None) -> str:
        """Build a glob for the directories matching ``partition_filter``. It may also match other partitions."""
        levels = (
            _build_partition_glob(name, (partition_filter or {}).get(name))
            for name in self.layout.partition_by
        )
        return re.sub(r"(/\w+=\*)+$", "", "/".join([self.location, *levels]))

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the stored rows, if any, using the layout's schema so that ``month=03`` is not inferred as a number.

        ``partition_filter`` maps partition columns to values and limits the directories Spark lists.
        The result may include other partitions, so callers must still filter the rows.
        """
        pattern = self.pattern(partition_filter)
        if not self.exists() or not storage.has_glob_match(self.spark, pattern):
            return self.layout.typed(self.spark.range(0)).limit(0)
        self.check_layout()
        options = _FORMAT_OPTIONS[self.layout.file_format] | {"basePath": self.location}
        with limit_listing_parallelism(self.spark):
            stored_df = self.spark.read.load(
                pattern, self.layout.file_format, self.layout.schema, **options
            )
        return stored_df.selectExpr(*self.layout.columns)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read an append-only table as a stream. The table directory must exist."""
        trigger_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        options = _FORMAT_OPTIONS[self.layout.file_format] | trigger_options
        return self.spark.readStream.load(
            self.location, self.layout.file_format, self.layout.schema, **options
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Recover partitions left staged by a crash, then call ``read_within``. For the table's writer only."""
        self.recover()
        return self.read_within(df)

    def read_within(self, df: DataFrame) -> DataFrame:
        """Read the partitions matching the partition keys, or key prefixes, in ``df``."""
        partition_cols = [
            name for name in self.layout.partition_by if name in df.columns
        ]
        partition_keys = listed_keys(df, partition_cols) if self.exists() else []
        if partition_keys is None:
            return semi_join(self.read(), df, partition_cols)
        return self.read({partition_cols[0]: (key[0] for key in partition_keys)}).where(
            is_in_keys(partition_cols, partition_keys)
        )

    def recover(self) -> None:
        """Restore partitions left missing by an interrupted write. Only the table's writer may call this."""
        finish_interrupted_swaps(
            self.spark, self.location, len(self.layout.partition_by)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema: fill missing columns with nulls, compute derived ones and drop extras."""
        return self.layout.typed(df).withColumns(dict(self.layout.derived()))

    def overwrite(
        self, df: DataFrame, *, part_size: int | None = None, cache: bool = True
    ) -> Written:
        """Overwrite the partitions present in ``df``.

        With ``part_size``, each partition is split into consecutive files of exactly that many rows, with any
        remainder in the last file. The input is evaluated twice; pass ``cache=False`` if it is cheap to recompute.
        """
        if part_size is not None:
            require_positive(part_size=part_size)
        with (cached if cache else nullcontext)(self.conform(df)) as df:
            size = measure(count_partition_rows(df, self.layout))
            if size.rows:
                self.write(
                    repartition_for_write(df, self.layout, size, part_size),
                    "overwrite",
                    part_size,
                )
            return size.new

    def merge(
        self,
        df: DataFrame,
        *,
        newest_by: Sequence[str] = (),
        cache: bool = True,
        counts: DataFrame | None = None,
        carried: Mapping[str, str] | None = None,
    ) -> Written:
        """Upsert ``df``, rewriting only the partitions that change.

        For each key, keep the entire incoming or stored row with the greatest ``newest_by`` values, preferring the
        incoming row on ties. Without ``newest_by``, keys in ``df`` must be unique. Merging rows that are already
        stored or superseded rewrites no files.

        ``counts`` is an optional precomputed ``count_partition_rows`` result. For ``carried``, see ``compare``.
        """
        with (cached if cache else nullcontext)(self.conform(df)) as df:
            self.recover()
            if self.exists():
                with self.revision(df, newest_by, carried, counts) as (
                    comparison_df,
                    size,
                ):
                    if size.rows:
                        self.write_revision(
                            comparison_df, comparison_df.where("_change IS NOT NULL")
                        )
            elif (
                size := measure(
                    count_partition_rows(df, self.layout) if counts is None else counts
                )
            ).rows:
                repartitioned_df = repartition_for_write(df, self.layout, size)
                if newest_by:
                    key = get_task_local_key(repartitioned_df, self.layout.sort_order)
                    order_by = [f"{name} DESC" for name in newest_by]
                    repartitioned_df = top_per_key(
                        repartitioned_df, key, order_by, 1, "_place"
                    ).drop("_place")
                self.write(repartitioned_df, "overwrite")
            return size.new

    @contextmanager
    def revision(
        self,
        df: DataFrame,
        newest_by: Sequence[str],
        carried: Mapping[str, str] | None,
        counts: DataFrame | None,
        sibling_tables: Sequence["Table"] = (),
    ) -> Iterator[tuple[DataFrame, WriteSize]]:
        """Run ``compare`` on conformed rows and their target partitions, caching the result within the context.

        The result is already partitioned for writing, so stored rows are shuffled only once.
        """
        counts = (
            checkpointed(count_partition_rows(df, self.layout))
            if counts is None
            else counts
        )
        candidate_dfs = [with_role(df, RowRole.NEW)]
        stored_counts = None
        if table_exists := self.exists():
            stored_df = self.read_within(counts)
            candidate_dfs.append(with_role(stored_df, RowRole.STORED))
            stored_counts = count_partition_rows(stored_df, self.layout)
        candidate_dfs += [
            sibling.keys_elsewhere(counts, self.layout) for sibling in sibling_tables
        ]
        size = measure(counts, stored_counts)
        combined_df = reduce(DataFrame.union, candidate_dfs)
        repartitioned_df = (
            repartition_for_write(combined_df, self.layout, size)
            if size.rows
            else combined_df
        )
        with cached(
            compare(
                repartitioned_df,
                self.layout,
                newest_by,
                carried if table_exists else None,
            )
        ) as comparison_df:
            yield comparison_df, size

    def write_revision(
        self, comparison_df: DataFrame, partitions_df: DataFrame | None = None
    ) -> None:
        """Write the result of ``revision``, optionally restricted to the partitions in ``partitions_df``."""
        df = comparison_df.where("_held").selectExpr(*self.layout.columns)
        self.write(
            (
                df
                if partitions_df is None
                else filter_by_keys(df, partitions_df, self.layout.partition_by)
            ),
            "overwrite",
        )

    def keys_elsewhere(self, partitions_df: DataFrame, layout: Layout) -> DataFrame:
        """Return this table's keys in the given partitions as merge candidates for another table of the same name."""
        keys_df = (
            self.read_partitions_of(partitions_df).select(*layout.sort_order).dropna()
        )
        return with_role(layout.typed(keys_df), RowRole.ELSEWHERE)

    def vacate(self, partitions_df: DataFrame) -> None:
        """Truncate the given partitions, leaving one empty Parquet file in each directory."""
        partitions_df, metrics = checkpoint_with_metrics(
            partitions_df, "count(*) AS count"
        )
        if metrics["count"]:
            self.write(self.layout.typed(partitions_df), "overwrite")
            self.blank_markers(partitions_df)

    def blank_markers(self, partitions_df: DataFrame) -> None:
        """Replace the marker files just written to the given partitions with empty Parquet files.

        Spark only overwrites partitions that receive a row, so a null-key row is used as a temporary placeholder.
        """
        markers_df = self.read_within(partitions_df).where(
            f"{self.layout.key[0]} IS NULL"
        )
        empty_parquet = io.BytesIO()
        pq.write_table(
            to_arrow_schema(
                markers_df.drop(*self.layout.partition_by).schema
            ).empty_table(),
            empty_parquet,
        )
        for (file_uri,) in checkpointed(
            markers_df.selectExpr("input_file_name()").distinct()
        ).toLocalIterator():
            storage.write_bytes(self.spark, unquote(file_uri), empty_parquet.getvalue())

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files in a single pass. Adaptive query execution splits oversized partitions."""
        self.write(
            self.conform(df).hint("rebalance", *self.layout.partition_by), "append"
        )

    def append_new(self, df: DataFrame) -> None:
        """Append only rows whose key is not already stored, making reruns idempotent."""
        if self.exists():
            df = checkpointed(self.conform(df))
            stored_df = filter_by_keys(
                self.read_partitions_of(df), df, self.layout.key[:1]
            )
            df = df.join(stored_df, list(self.layout.sort_order), "left_anti")
        self.append(df)

    def write(self, df: DataFrame, mode: str, part_size: int | None = None) -> None:
        """Write conformed rows without repartitioning, producing a sorted file per task and table partition."""
        self.check_layout()
        df.drop(TASK_COLUMN).sortWithinPartitions(*self.layout.sort_order).write.save(
            self.location,
            self.layout.file_format,
            mode,
            list(self.layout.partition_by),
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=part_size or 0,
            **_FORMAT_OPTIONS[self.layout.file_format],
        )


@dataclass(frozen=True)
class Lake:
    """A collection of tables under one root path, such as ``s3a://bucket/lake``."""

    spark: SparkSession
    root: str

    @classmethod
    def empty(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared temporary directory, for trial runs."""
        return cls(spark, new_temp_location(spark, "lake"))

    def location(self, path: str) -> str:
        return f"{self.root.rstrip('/')}/{path}"

    def table(self, layout: Layout) -> Table:
        """Return the table for ``layout``, using its fallback directory if another layout occupies the primary one."""
        table = Table(self.spark, self.location(layout.folder), layout)
        if layout.spare_folder and table.stored_partitioning() not in (
            (),
            layout.partition_by,
        ):
            return Table(self.spark, self.location(layout.spare_folder), layout)
        return table

    def bar_table(self, name: str, partition_by: tuple[str, ...]) -> Table:
        """Return the bar table with the given name and partition columns."""
        (layout,) = (
            layout
            for layout in BAR_LAYOUTS
            if (layout.name, layout.partition_by) == (name, partition_by)
        )
        return self.table(layout)

    def tables_named(self, name: str) -> list[Table]:
        """Return the existing bar tables with the given name. Minute bars may have two: merged and archived."""
        tables = (self.table(layout) for layout in BAR_LAYOUTS if layout.name == name)
        return [table for table in tables if table.exists()]
