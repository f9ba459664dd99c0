"""List files and manage small state files on any file system accessible to the Spark session."""

from collections.abc import Iterator

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# On object stores, a write becomes visible atomically on close, whereas a rename is a copy.
_OBJECT_STORES = ("s3", "s3a", "gs", "oss", "cosn", "obs")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _uses_checksum_files(spark: SparkSession, file_system) -> bool:
    return is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    )


def _resolve_without_checksums(spark: SparkSession, location: str):
    """Like ``_resolve``, but bypass checksum sidecar files so that state files can be edited manually."""
    file_system, path = _resolve(spark, location)
    return (
        file_system.getRawFileSystem()
        if _uses_checksum_files(spark, file_system)
        else file_system
    ), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def file_size(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve(spark, location)
    return file_system.getFileStatus(path).getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute URI, with special characters such as spaces percent-encoded."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def require_unicode_names(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is local and the JVM locale is ASCII, as listing it would silently omit non-ASCII names."""
    encoding = getattr(spark._jvm, "java.lang.System").getProperty("sun.jnu.encoding")
    if encoding in ("ANSI_X3.4-1968", "US-ASCII") and qualify_path(
        spark, folder
    ).startswith("file:"):
        raise OSError(
            f"start Spark in a UTF-8 locale, such as LC_ALL=C.UTF-8, to list {folder} in full"
        )


def iter_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a folder's entries, or nothing if the folder does not exist."""
    file_system, path = _resolve(spark, folder)
    if file_system.exists(path):
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def iter_files(
    spark: SparkSession, folder: str, recursive: bool
) -> Iterator[tuple[str, int, int, str]]:
    """Lazily yield the relative path, size, modification time and URI of each file in ``folder``."""
    file_system, root = _resolve(spark, folder)
    prefix = qualify_path(spark, folder).rstrip("/") + "/"
    entries = file_system.listFiles(root, recursive)
    while entries.hasNext():
        entry = entries.next()
        location = entry.getPath()
        relative_path = location.toString().removeprefix(prefix)
        yield relative_path, entry.getLen(), entry.getModificationTime(), location.toUri().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return bool(file_system.globStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, path = _resolve_without_checksums(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create or replace a small state file, so a crash never leaves it partially written."""
    _write_atomically(
        spark, *_resolve_without_checksums(spark, location), text.encode()
    )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create or replace a small data file that Spark will read."""
    _write_atomically(spark, *_resolve(spark, location), content)


def _write_atomically(spark: SparkSession, file_system, path, content: bytes) -> None:
    scheme = file_system.getUri().getScheme()
    write_path = path
    if scheme not in _OBJECT_STORES:
        write_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            path.getParent(), f".{path.getName()}.next"
        )
    stream = file_system.create(write_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if scheme == "file":
        moves = [(write_path, path)]
        if _uses_checksum_files(spark, file_system):
            moves.append(
                (
                    file_system.getChecksumFile(write_path),
                    file_system.getChecksumFile(path),
                )
            )
            file_system = file_system.getRawFileSystem()
        if not all(file_system.rename(*move) for move in moves):
            raise OSError(f"could not replace {path.toString()}")
    elif write_path is not path:
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(write_path, path, options)


def s3_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's ``fs.s3a.*`` settings with the prefix removed."""
    return dict(
        spark._jsparkSession.sessionState()
        .newHadoopConf()
        .getPropsWithPrefix("fs.s3a.")
    )
