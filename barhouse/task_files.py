"""File access for Python code inside Spark tasks, using PyArrow file systems since the Hadoop client is unavailable."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from barhouse import storage

# The URI schemes that PyArrow can open.
_SCHEMES = ("file", "s3", "s3a", "gs", "hdfs", "viewfs", "abfs", "abfss")
# Maps Hadoop S3 config keys to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint.region": "region",
}


def is_supported_uri(uri: str) -> bool:
    """Return whether tasks can open URIs with this scheme."""
    return urlsplit(uri).scheme in _SCHEMES


def s3_options(settings: Mapping[str, str], bucket: str) -> dict:
    """Convert Hadoop settings from ``storage.s3_settings`` to PyArrow ``S3FileSystem`` options for a bucket."""

    def get_setting(name: str) -> str | None:
        return settings.get(f"bucket.{bucket}.{name}") or settings.get(name) or None

    options = {
        option: get_setting(name)
        for name, option in _S3_OPTIONS.items()
        if get_setting(name)
    }
    if endpoint := get_setting("endpoint"):
        scheme, _, host = endpoint.rpartition("://")
        options["endpoint_override"] = host
        options["scheme"] = scheme or (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
        options["force_virtual_addressing"] = get_setting("path.style.access") != "true"
    return options


def locate(uri: str, s3_settings: Mapping[str, str]) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and a path within it."""
    parts = urlsplit(uri)
    if parts.scheme in ("s3", "s3a") and (
        options := s3_options(s3_settings, parts.netloc)
    ):
        return fs.S3FileSystem(**options), parts.netloc + unquote(parts.path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@%"))


@dataclass
class _SharedPath:
    """A path that is defined on the driver and opened in tasks."""

    uri: str
    s3_settings: Mapping[str, str] = field(repr=False)
    _place: tuple[fs.FileSystem, str] | None = field(default=None, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        return cls(storage.uri(spark, location).rstrip("/"), storage.s3_settings(spark))

    def _located(self) -> tuple[fs.FileSystem, str]:
        self._place = self._place or locate(self.uri, self.s3_settings)
        return self._place


class SharedFlag(_SharedPath):
    """A flag that any task in a job can set or check, backed by an empty marker file in the shared folder."""

    def is_set(self) -> bool:
        file_system, path = self._located()
        return file_system.get_file_info(path).is_file

    def set(self) -> None:
        file_system, path = self._located()
        file_system.create_dir(path.rpartition("/")[0])
        file_system.open_output_stream(path).close()


class SharedFolder(_SharedPath):
    """A folder of small files for sharing state across tasks and task retries."""

    _is_made = False

    def read(self, name: str) -> bytes | None:
        """Return the file's content, or None if it does not exist."""
        file_system, path = self._located()
        try:
            with file_system.open_input_stream(f"{path}/{name}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, content: bytes) -> None:
        file_system, path = self._located()
        if not self._is_made:
            file_system.create_dir(path)
            self._is_made = True
        with file_system.open_output_stream(f"{path}/{name}") as file:
            file.write(content)
