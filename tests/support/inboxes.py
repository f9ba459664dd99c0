"""Reference implementation of import folder inspection that decompresses every CSV member."""

import io
import zipfile
import zlib

from barhouse.sources.deliveries import FileKind


def _decompress_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> tuple[int, bytes | int]:
    """Return a member's size and content, or its size and CRC from the central directory if it is corrupt."""
    try:
        content = archive.read(entry)
    except (zipfile.BadZipFile, zlib.error):
        return entry.file_size, entry.CRC
    return len(content), content


def _read_csv_members(content: bytes) -> tuple | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return tuple(
        _decompress_member(archive, entry)
        for entry in archive.infolist()
        if entry.filename[-4:].lower() == ".csv"
    )


def inspect_by_unpacking(files: dict[str, bytes], kind: FileKind) -> list[tuple]:
    """Return the expected ``inspect_folder`` rows for a path-to-content mapping, sorted by path."""
    rows, first_path_by_members = [], {}
    for path, content in sorted(files.items()):
        details = (None, None, None)
        if not path.lower().endswith(f".{kind.extension}"):
            status = "other_type"
        elif "/" in path and not kind.in_subfolders:
            status = "in_subfolder"
        elif not content:
            status = "empty"
        elif not kind.zipped:
            status, details = "ready", (1, len(content), None)
        elif members := _read_csv_members(content):
            status = "ready"
            details = (
                len(members),
                sum(size for size, _ in members),
                first_path_by_members.get(members),
            )
            first_path_by_members.setdefault(members, path)
        else:
            status = "no_directory" if members is None else "no_csv"
        rows.append((path, len(content), status, *details))
    return rows
