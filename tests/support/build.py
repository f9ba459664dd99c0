"""Build small tables, archives and API replies for tests."""

import io
import json
import zipfile
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

INGESTED_AT = datetime(2024, 1, 2, 16)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls.

    ``schema`` is either a DDL string or the name of a staged table.
    """
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_parquet(path: Path, schema: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def make_bar(
    seq: int, symbol: str | None, time, close: float | None = 10.0, **columns
) -> dict:
    """Build a feed row whose OHLC prices all default to ``close``."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    amounts = {"volume": 100.0, "amount": close and 100.0 * close}
    return (
        {"seq": seq, "symbol": symbol, "time": time, "ingested_at": INGESTED_AT}
        | prices
        | amounts
        | columns
    )


def make_zip_bytes(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_csv_text(*records: str) -> str:
    """Build CSV text with a generated header matching the first record's column count."""
    header = ",".join(f"h{i}" for i in range(records[0].count(",") + 1))
    return "\n".join([header, *records]) + "\n"


def make_delivery(file_id: int, path: str, content: str | bytes) -> dict:
    return {
        "file_id": file_id,
        "path": path,
        "size_bytes": len(content),
        "mtime_ms": file_id * 1500,
        "content": content,
    }


def archive(file_id: int, path: str, *records: str) -> dict:
    """Build a delivery row for a ZIP file with one CSV member."""
    return make_delivery(
        file_id, path, make_zip_bytes({"bars.csv": make_csv_text(*records)})
    )


def reply(reply_id: int, body, **columns) -> dict:
    """Build a successful daily API reply, serializing ``body`` as JSON unless it is a string or None."""
    return {
        "reply_id": reply_id,
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "fetched_at": INGESTED_AT,
        "vendor": "vendor_a",
        "batch_no": 1,
        "period": "1d",
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 1, 31),
        "stock_codes": [],
    } | columns


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all data files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def find_rewritten_folders(before: set[str], after: set[str]) -> set[str]:
    """Return the folders whose files differ between two ``list_data_files`` results."""
    return {str(Path(name).parent) for name in before ^ after}
