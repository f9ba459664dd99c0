"""Persistent state for incremental loads. State is always written after the data it describes."""

import json
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse import storage
from barhouse.functions.text import WHITE_SPACE, trimmed
from barhouse.sources.deliveries import manifest_key

DAILY_WATERMARK = "meta/ingestion/daily_watermark.txt"
STREAMED_DAILY_WATERMARK = "meta/ingestion/streamed_daily_watermark.txt"
MINUTE_MANIFEST = "meta/ingestion/minute_zip_manifest"


def parse_day(day: str | date) -> date:
    """Parse a ``date`` or a ``YYYY-MM-DD`` or ``YYYYMMDD`` string, rejecting dates before 1900."""
    text = str(day).strip(WHITE_SPACE)
    if not re.fullmatch(r"\d{4}(-?)\d\d\1\d\d", text, re.ASCII) or text < "1900":
        raise ValueError(f"{day!r} is not a date written as YYYY-MM-DD or YYYYMMDD")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class StateFile:
    """Key-value state stored in a JSON file. Each write replaces the entire file."""

    spark: SparkSession
    location: str

    def read(self) -> dict:
        """Return the stored values, or an empty dict if the file is missing."""
        return json.loads(storage.read_text(self.spark, self.location) or "{}")

    def write(self, **values) -> None:
        storage.write_text(self.spark, self.location, json.dumps(values) + "\n")


@dataclass(frozen=True)
class Watermark:
    """The latest loaded date, stored in a text file."""

    spark: SparkSession
    location: str

    def read(self) -> date | None:
        """Return the stored date, or None if the file is missing or blank. Raise ``ValueError`` if it is invalid."""
        text = (storage.read_text(self.spark, self.location) or "").strip(WHITE_SPACE)
        return parse_day(text) if text else None

    def advance_to(self, day: date) -> None:
        """Store ``day`` if it is later than the current watermark."""
        if day > (self.read() or date.min):
            storage.write_text(self.spark, self.location, f"{day:%Y%m%d}\n")


@dataclass(frozen=True)
class Manifest:
    """An append-only Parquet table of fully imported file versions."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        """Return whether the manifest has been created."""
        return storage.exists(self.spark, self.location)

    def keys(self) -> DataFrame:
        """Return the recorded ``manifest_key`` values, or an empty DataFrame if there is no manifest."""
        if not self.exists():
            return self.spark.sql("SELECT '' AS manifest_key LIMIT 0")
        return self.spark.read.schema("manifest_key string").parquet(self.location)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``recorded`` flag indicating whether each row's ``manifest_key`` is in the manifest."""
        recorded_df = self.keys().distinct().withColumn("recorded", F.lit(True))
        return df.join(recorded_df, "manifest_key", "left").fillna(False, "recorded")

    def check(self, files_df: DataFrame) -> DataFrame:
        """Return each file's ``path``, ``manifest_key`` and ``recorded`` flag."""
        return self.mark(files_df.select("path", manifest_key().alias("manifest_key")))

    def record(self, df: DataFrame) -> None:
        """Append each row's ``manifest_key`` to the manifest."""
        df.select("manifest_key").hint("rebalance").write.parquet(
            self.location, "append"
        )

    def adopt_lines(self, lines_df: DataFrame) -> None:
        """Import a plain-text manifest from a single-column DataFrame of its lines."""
        self.record(
            lines_df.select(trimmed(lines_df.columns[0]).alias("manifest_key")).filter(
                "manifest_key <> ''"
            )
        )
