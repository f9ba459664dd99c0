"""Table definitions for the lake: the path, schema, key and partitioning of each table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import BAR_KEY, MEASURES, vwap
from barhouse.functions.symbols import exchange_of
from barhouse.functions.times import minute_key, month_key, year_key
from barhouse.sources.deliveries import DAILY_FILES, INDEX_FILES, MINUTE_FILES
from barhouse.sources.tables import SCHEMAS

# Metadata columns that describe a row's provenance rather than its content.
LINEAGE_COLUMNS = (
    *("source", "ingested_at", "seq", "reply_id", "path", "file_id", "feed", "feeds"),
    *("load_id", "changed_in", "replaced", "sightings", "support", "overruled"),
)


@dataclass(frozen=True)
class Layout:
    """The storage layout of a table.

    ``schema`` lists all columns, including partition columns. Files are sorted by ``key``, which is unique
    within a partition unless the table is append-only. ``derived`` returns the columns that are
    computed from the others on every write. ``spare_folder`` is the fallback path, used when ``folder`` already
    contains a table with different partitioning. If the input has duplicate keys, deduplication keeps the
    row with the greatest ``newest_by`` values.
    """

    folder: str
    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    derived: Callable[[], Mapping[str, Column]] = dict
    file_format: str = "parquet"
    rows_per_file: int = 5_000_000
    spare_folder: str | None = None
    newest_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def sort_order(self) -> tuple[str, ...]:
        return (*self.partition_by, *self.key)

    def partition_folder(self) -> Column:
        """A row's partition as text, like ``trade_date=2024-01-02/exchange=SZ``."""
        return F.expr(
            " || '/' || ".join(f"'{name}=' || {name}" for name in self.partition_by)
        )

    def partition_values(self) -> dict[str, Column]:
        """Parse the partition columns from a ``partition_key`` produced by ``partition_folder``."""
        segment_patterns = (
            f"{name}=({'.*' if name == 'exchange' else '[^/]*'})"
            for name in self.partition_by
        )
        pattern = "(?s)^" + "/".join(segment_patterns)
        return {
            name: F.regexp_extract("partition_key", pattern, group).try_cast(
                self.columns[name]
            )
            for group, name in enumerate(self.partition_by, 1)
        }

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with null and dropping extra columns."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


def double_columns_ddl(*names: str) -> str:
    """Return a DDL schema fragment that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)


def _derive_exchange_partition() -> dict[str, Column]:
    return {"exchange": exchange_of("symbol")}


def _derive_monthly_partition() -> dict[str, Column]:
    return _derive_exchange_partition() | {
        "year": year_key("time"),
        "month": month_key("time"),
    }


def _derive_daily_partition() -> dict[str, Column]:
    return _derive_exchange_partition() | {"trade_date": F.expr("date(time)")}


def by_market() -> dict[str, Column]:
    """Derive the partition column for tables with one row per symbol. It has four values and is stable per symbol."""
    return {
        "market": F.expr(
            "IF(right(symbol, 2) IN ('SH', 'SZ', 'BJ'), right(symbol, 2), 'other')"
        )
    }


_MONTHLY_PARTITION_COLUMNS = ("exchange", "year", "month")
_DAILY_PARTITION_COLUMNS = ("trade_date", "exchange")

# Row limits target file sizes of 128-512 MB for daily bars (the default) and 256 MB to 1 GB for minute bars.
# Merges write smaller files because they cap the rows per task (`distribution.ROWS_PER_TASK`).
_MINUTE_ROWS_PER_FILE = 12_000_000

# All daily bar sources share this schema, and prices are stored unadjusted. When available to the loader,
# `seq` is the bar's sequence number in the staged feed and `reply_id` identifies its API response. The two
# are never compared: across inputs, the later load takes precedence. `load_id` identifies that load, `replaced`
# flags a correction, and `sightings` counts the inputs that contained the bar. `support` and
# `overruled` record the result of the vendor consensus vote.
DAILY_BARS = Layout(
    "curated/daily_bars",
    f"""symbol string, time date, {double_columns_ddl(*DAILY_FILES.measures, "settle", "open_interest")},
        suspended boolean, source string, ingested_at timestamp_ntz, seq bigint, reply_id bigint,
        load_id string, replaced boolean, sightings bigint, support bigint, overruled boolean,
        exchange string, year string, month string""",
    BAR_KEY,
    _MONTHLY_PARTITION_COLUMNS,
    lambda: _derive_monthly_partition() | {"suspended": F.expr("is_paused = 1")},
)

INDEX_BARS = Layout(
    "curated/index_daily_bars",
    f"""symbol string, time date, {double_columns_ddl(*INDEX_FILES.measures)}, source string,
        exchange string, year string, month string""",
    BAR_KEY,
    _MONTHLY_PARTITION_COLUMNS,
    _derive_monthly_partition,
)

# Input feeds, from lowest to highest priority for minute bars.
MINUTE_FEEDS = ("archive", "reply", "staged")

# Minute bars merged from API responses and the staged feed. `feed` is the stored bar's input feed, and `feeds`
# is a bitmask, indexed by position in MINUTE_FEEDS, of every feed that has supplied its key. `changed_in` is the
# logged load that inserted the bar or last changed one of its finite measures.
MINUTE_BARS = Layout(
    "curated/minute_bars_1m",
    f"""symbol string, time timestamp_ntz, bar_minute_key string, {double_columns_ddl(*MEASURES, "vwap")},
        trade_count bigint, source string, ingested_at timestamp_ntz, seq bigint, reply_id bigint,
        feed string, feeds int, changed_in int, trade_date date, exchange string""",
    BAR_KEY,
    _DAILY_PARTITION_COLUMNS,
    lambda: _derive_daily_partition()
    | {"bar_minute_key": minute_key("time"), "vwap": vwap()},
    rows_per_file=_MINUTE_ROWS_PER_FILE,
    spare_folder="curated/minute_bars_1m_merged",
)

_IMPORTED_BAR_SCHEMA = f"symbol string, time timestamp_ntz, {double_columns_ddl(*MINUTE_FILES.measures)}, path string, file_id bigint"

# Minute bars from archives. Each archive has its own partitions, so it can be overwritten independently. If a lake
# has both merged and archived minute bars, the table created second uses its `spare_folder`.
ARCHIVED_MINUTE_BARS = Layout(
    MINUTE_BARS.folder,
    f"{_IMPORTED_BAR_SCHEMA}, trade_date date, exchange string, source string",
    BAR_KEY,
    (*_DAILY_PARTITION_COLUMNS, "source"),
    _derive_daily_partition,
    rows_per_file=_MINUTE_ROWS_PER_FILE,
    spare_folder="curated/minute_bars_1m_archived",
)

# Compacted bars from all archives, deduplicated by symbol and time to keep the latest delivery.
MINUTE_HISTORY = Layout(
    "curated/minute_history",
    f"{_IMPORTED_BAR_SCHEMA}, trade_date date, exchange string",
    BAR_KEY,
    _DAILY_PARTITION_COLUMNS,
    _derive_daily_partition,
    rows_per_file=_MINUTE_ROWS_PER_FILE,
    newest_by=("file_id", "path"),
)

# Tables whose loads are recorded in the ingestion log.
BAR_LAYOUTS = (
    DAILY_BARS,
    INDEX_BARS,
    MINUTE_BARS,
    ARCHIVED_MINUTE_BARS,
    MINUTE_HISTORY,
)
BAR_TABLE_NAMES = sorted({layout.name for layout in BAR_LAYOUTS})

RESAMPLED_WIDTHS = (5, 15)


def resampled_minute_bars(minutes: int) -> Layout:
    """Return the layout for bars resampled to ``minutes``. ``changed_in`` is the maximum over the source bars."""
    schema = f"""symbol string, time timestamp_ntz, {double_columns_ddl(*MEASURES)}, bar_count bigint, changed_in int,
        trade_date date, exchange string"""
    folder = f"curated/minute_bars_{minutes}m"
    return replace(
        MINUTE_BARS,
        folder=folder,
        schema=schema,
        derived=_derive_daily_partition,
        spare_folder=None,
    )


def period_bars(period: str) -> Layout:
    """Return the layout for bars aggregated by ``week`` or ``month``."""
    return Layout(
        f"curated/{period}ly_bars",
        f"""symbol string, period_start date, first_date date, last_date date, {double_columns_ddl(*MEASURES)},
            bar_count bigint, year string""",
        ("symbol", "period_start"),
        ("year",),
        lambda: {"year": year_key("period_start")},
    )


ADJUSTMENT_FACTORS = Layout(
    "curated/adjustment_factors",
    f"""symbol string, ex_date date, {double_columns_ddl("ratio", "cumulative_factor", "vendor_ratio")},
        agrees boolean, exchange string""",
    ("symbol", "ex_date"),
    ("exchange",),
    _derive_exchange_partition,
)

RAW_REPLIES = Layout(
    "raw",
    """reply_id bigint, batch_no int, period string, fetched_at timestamp_ntz, payload string,
       vendor string, type string, trade_date date""",
    ("reply_id",),
    ("vendor", "type", "trade_date"),
    file_format="json",
)

# Index of the responses in the raw layer. It is stored in that layer; the underscore hides it from payload readers.
RAW_INDEX = Layout(
    "_index/replies",
    "reply_id bigint, fetched_at timestamp_ntz, trade_date date, month date",
    ("reply_id",),
    ("month",),
    lambda: {"month": F.expr("trunc(trade_date, 'MONTH')")},
)

_JSONL_BAR_SCHEMA = f"symbol string, time string, {double_columns_ddl(*MEASURES, 'settle', 'open_interest')}, source string"

DAILY_JSONL = Layout(
    "jsonl/daily_bars",
    f"{_JSONL_BAR_SCHEMA}, exchange string, year string, month string",
    BAR_KEY,
    _MONTHLY_PARTITION_COLUMNS,
    _derive_monthly_partition,
    file_format="json",
)

MINUTE_JSONL = Layout(
    "jsonl/minute_bars_1m",
    f"{_JSONL_BAR_SCHEMA}, trade_date date, exchange string",
    BAR_KEY,
    _DAILY_PARTITION_COLUMNS,
    _derive_exchange_partition,
    file_format="json",
)

INSTRUMENTS = Layout(
    "meta/instruments",
    """symbol string, exchange string, name string, list_date date, delist_date date, asset_type string,
       board string, is_active boolean, updated_at timestamp_ntz, seq bigint, market string""",
    ("symbol",),
    ("market",),
    by_market,
)

# Append-only. Each entry counts keys per load and partition: received (`row_count`), inserted (`new_rows`), updated
# (`replaced_rows`), deleted (`removed_rows`) and stored afterwards (`stored_rows`). `changed` also covers lineage-only
# changes. `digest` is the partition's content hash after the load, or otherwise a hash that identifies the entry.
# Entries imported from another loader keep their table name in `foreign_table` if this lake does not recognize it.
INGESTION_LOG = Layout(
    "meta/ingestion_log",
    """load_no int, digest bigint, table_name string, partition_key string, source string, row_count bigint,
       new_rows bigint, replaced_rows bigint, removed_rows bigint, stored_rows bigint, changed boolean, files bigint,
       min_time timestamp_ntz, max_time timestamp_ntz, watermark timestamp_ntz, status string, error_message string,
       ingested_at timestamp_ntz, foreign_table string""",
    ("digest", "partition_key", "source"),
    ("table_name",),
)

# Write-ahead entries for each table's latest load, persisted before any data is modified.
LOAD_INTENTS = replace(
    INGESTION_LOG,
    folder="meta/ingestion/intents",
    schema=f"{INGESTION_LOG.schema}, old_digest bigint",
)

# Every bar request sent to the live service, by job run. `outcome` is `answered` or the failure type.
SENT_REQUESTS = Layout(
    "meta/ingestion/sent_requests",
    """request_key string, start_date date, end_date date, batch_no int, reply_id bigint, fetched_at timestamp_ntz,
       status int, outcome string, error_message string, job string, run_no int""",
    ("reply_id",),
    ("job", "run_no"),
)

# Staged minute rows, buffered by micro-batch until their trading day closes.
BUFFERED_MINUTES = Layout(
    "staging/held_minutes",
    f"{SCHEMAS['minute_feed']}, trade_date date, batch_no bigint",
    BAR_KEY,
    ("trade_date", "batch_no"),
)

WATERMARKS = Layout(
    "meta/watermark",
    "dataset string, symbol string, last_time timestamp_ntz, updated_at timestamp_ntz, days_behind int",
    ("symbol",),
    ("dataset",),
)

MINUTE_DELIVERIES = Layout(
    "meta/ingestion/minute_deliveries",
    "path string, file_id bigint, batch_no bigint",
    ("path",),
    ("batch_no",),
)

# Every partition that an archive has ever populated, and those it has since left empty.
ARCHIVE_PARTITIONS = Layout(
    "meta/ingestion/archive_partitions",
    "source string, trade_date date, exchange string, year string",
    ("source", *_DAILY_PARTITION_COLUMNS),
    ("year",),
    lambda: {"year": year_key("trade_date")},
)
VACATED_PARTITIONS = replace(
    ARCHIVE_PARTITIONS, folder="meta/ingestion/vacated_partitions"
)

UNHEALTHY_PARTITIONS = Layout(
    "meta/errors/unhealthy_partitions",
    """table_name string, partition_key string, stored_keys bigint, logged_keys bigint, ok_entries bigint,
       other_entries bigint, difference bigint, health string, audited_at timestamp_ntz, audit_date date""",
    ("audited_at", "table_name", "partition_key"),
    ("audit_date",),
    lambda: {"audit_date": F.expr("date(audited_at)")},
)

UNMIGRATED_ROWS = Layout(
    "meta/errors/unmigrated_rows",
    "file string, row_no bigint, folder string, symbol string, time_text string, reason string",
    ("file", "row_no"),
    ("reason",),
)

UNPUBLISHED_MINUTES = Layout(
    "meta/errors/unpublished_minutes",
    f"{SCHEMAS['minute_feed']}, arrival_month date",
    ("seq",),
    ("arrival_month",),
    lambda: {"arrival_month": F.expr("trunc(ingested_at, 'MONTH')")},
)

REJECTED_RECORDS = Layout(
    "meta/errors/rejected_records",
    """dataset string, path string, file_id bigint, member_no int, record_no bigint, reason string,
       cell_count int, symbol_cell string, time_cell string""",
    ("path", "file_id", "member_no", "record_no"),
    ("dataset",),
)

FAILED_REPLIES = Layout(
    "meta/errors/failed_replies",
    """reply_id bigint, vendor string, start_date date, end_date date, batch_no int, status int,
       failure string, fetched_at timestamp_ntz, fetch_month date""",
    ("reply_id", "fetched_at"),
    ("fetch_month",),
    lambda: {"fetch_month": F.expr("trunc(fetched_at, 'MONTH')")},
)

INVALID_DAILY_BARS = Layout(
    "meta/errors/invalid_daily_bars",
    "symbol string, time date, rule string, seq bigint, source string, year string",
    (*BAR_KEY, "seq", "rule"),
    ("year",),
    lambda: {"year": year_key("time")},
)

UNMAPPED_SYMBOLS = Layout(
    "meta/errors/unmapped_symbols",
    "dataset string, raw_symbol string, row_count bigint",
    ("raw_symbol",),
    ("dataset",),
)
