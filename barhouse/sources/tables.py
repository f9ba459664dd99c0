"""Read the staged input tables, each stored as a Parquet file or folder ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

_MEASURE_FIELDS = (
    "open double, high double, low double, close double, volume double, amount double"
)
_DELIVERY_FIELDS = "file_id bigint, path string, size_bytes bigint, mtime_ms bigint"
_REPLY_FIELDS = "reply_id bigint, fetched_at timestamp_ntz, status int, body string"
_REQUEST_FIELDS = "vendor string, batch_no int, period string, start_date date, end_date date, stock_codes array<string>"
_LINE_FIELDS = "line_id bigint, line string"

SCHEMAS = {
    "minute_feed": f"""seq bigint, symbol string, time timestamp_ntz, {_MEASURE_FIELDS}, trade_count bigint,
        source string, ingested_at timestamp_ntz""",
    "daily_feed": f"""seq bigint, symbol string, time date, {_MEASURE_FIELDS}, pre_close double, adj_factor double,
        turnover_rate double, high_limit double, low_limit double, is_paused double, is_st double,
        source string, ingested_at timestamp_ntz""",
    "daily_archives": f"{_DELIVERY_FIELDS}, content binary",
    "minute_archives": f"{_DELIVERY_FIELDS}, content binary",
    "index_files": f"{_DELIVERY_FIELDS}, content string",
    "manifest_lines": _LINE_FIELDS,
    "universe_lines": _LINE_FIELDS,
    "market_replies": f"{_REPLY_FIELDS}, run_id bigint, {_REQUEST_FIELDS}",
    "backfill_replies": f"{_REPLY_FIELDS}, {_REQUEST_FIELDS}",
    "tick_replies": f"{_REPLY_FIELDS}, vendor string",
    "sector_replies": f"{_REPLY_FIELDS}, sector_name string",
    "instruments": """seq bigint, symbol string, exchange string, name string, list_date date,
        delist_date date, asset_type string, board string, is_active boolean, updated_at timestamp_ntz""",
    "load_log": """entry_id bigint, table_name string, partition_key string, source string, row_count int,
        new_rows int, min_time timestamp_ntz, max_time timestamp_ntz, status string, error_message string,
        ingested_at timestamp_ntz""",
    "sync_runs": """run_id bigint, start_date string, end_date string, chunk_size int,
        fetch_concurrency int, incremental boolean, watermark_text string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a staged table from ``data_dir`` using its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
