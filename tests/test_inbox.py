"""Tests for import folder inspection. The truncated and corrupt archives are synthetic."""

import io
import random
from pathlib import Path

import pytest

from barhouse import cli
from barhouse.jobs.minute_import import import_minute_folder
from barhouse.lake.state import MINUTE_MANIFEST, Manifest
from barhouse.quality import inbox
from barhouse.quality.inbox import (
    read_archive_metadata,
    inspect_folder,
    inspect_folders,
    summarize_inspection,
)
from barhouse.sources.deliveries import (
    DAILY_FILES,
    INDEX_FILES,
    MINUTE_FILES,
    read_folder,
)
from barhouse.sources.folder_walk import walk_folder
from tests.support.build import make_csv_text, make_zip_bytes
from tests.support.compare import collect_tuples
from tests.support.inboxes import inspect_by_unpacking

BARS = make_csv_text("600000.SH,2024-03-01 09:31:00,1,1,1,1")
VALID_ZIP = make_zip_bytes({"bars.csv": BARS})
FILES = {
    "a.zip": VALID_ZIP,
    "b 100%+主板.ZIP": make_zip_bytes({"readme.txt": "notes", "renamed.CSV": BARS}),
    "_hidden.zip": make_zip_bytes(
        {"one.csv": BARS, "more/two.csv": BARS + BARS, "none.csv": ""}
    ),
    "a.zip.tmp": VALID_ZIP[:20],
    "cut.zip": VALID_ZIP[:-30],
    "empty.zip": b"",
    "notes.zip": make_zip_bytes({"readme.txt": "notes"}),
    "old/.kept/a.zip": VALID_ZIP,
    "index.csv": BARS.encode(),
    "old/index.csv": BARS.encode(),
}


def write_inbox_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def test_reports_first_matching_finding_per_file(spark, tmp_path):
    inspection_df = inspect_folder(
        spark, write_inbox_files(tmp_path, FILES), DAILY_FILES
    )
    assert collect_tuples(
        inspection_df.filter("finding = 'ready'"),
        "path",
        "csv_members",
        "unpacked_bytes",
        "copy_of",
    ) == [
        ("_hidden.zip", 3, 3 * len(BARS), None),
        ("a.zip", 1, len(BARS), None),
        ("b 100%+主板.ZIP", 1, len(BARS), "a.zip"),
    ]
    assert collect_tuples(
        summarize_inspection(inspection_df),
        "finding",
        "files",
        "copies",
        "unpacked_bytes",
    ) == [
        ("empty", 1, 0, None),
        ("in_subfolder", 1, 0, None),
        ("no_csv", 1, 0, None),
        ("no_directory", 1, 0, None),
        ("other_type", 3, 0, None),
        ("ready", 3, 1, 5 * len(BARS)),
    ]


@pytest.mark.parametrize("kind", [MINUTE_FILES, INDEX_FILES], ids=["minute", "index"])
def test_inspection_matches_full_extraction_and_importer(
    spark, tmp_path, kind, lose_executors
):
    folder = write_inbox_files(tmp_path, FILES)
    inspection_df = inspect_folder(spark, folder, kind)
    lose_executors()
    rows = collect_tuples(inspection_df)
    assert rows == inspect_by_unpacking(FILES, kind)
    selected_paths = [
        (path,)
        for path, _, finding, *_ in rows
        if finding not in ("other_type", "in_subfolder")
    ]
    assert selected_paths == collect_tuples(read_folder(spark, folder, kind), "path")


def test_archive_metadata_reads_only_end_of_file():
    class CountingBytesIO(io.BytesIO):
        bytes_read = 0

        def read(self, size=-1):
            content = super().read(size)
            self.bytes_read += len(content)
            return content

    file = CountingBytesIO(
        make_zip_bytes({"large.csv": random.Random(1).randbytes(2_000_000)})
    )
    assert read_archive_metadata(file)["unpacked_bytes"] == 2_000_000
    assert file.bytes_read < 1000


def test_reports_archive_deleted_after_listing(spark, tmp_path, monkeypatch):
    def walk_then_delete_archive(*args):
        files = walk_folder(*args)
        (tmp_path / "b.zip").unlink()
        return files

    monkeypatch.setattr(inbox, "walk_folder", walk_then_delete_archive)
    inspection_df = inspect_folder(
        spark,
        write_inbox_files(tmp_path, {"a.zip": VALID_ZIP, "b.zip": VALID_ZIP}),
        DAILY_FILES,
    )
    assert collect_tuples(inspection_df, "path", "finding", "copy_of") == [
        ("a.zip", "ready", None),
        ("b.zip", "vanished", None),
    ]


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert inspect_folders(
        spark, dict.fromkeys([DAILY_FILES, INDEX_FILES], str(tmp_path))
    ).isEmpty()


def test_distinguishes_imported_from_new_and_changed_archives(
    spark, lake, tmp_path, capsys
):
    folder = write_inbox_files(
        tmp_path / "inbox", {"2024/done.zip": VALID_ZIP, "2024/changed.zip": VALID_ZIP}
    )
    import_minute_folder(spark, folder, lake.root)
    write_inbox_files(
        tmp_path / "inbox",
        {"2024/changed.zip": FILES["_hidden.zip"], "new.zip": VALID_ZIP},
    )
    expected = [
        ("2024/changed.zip", "ready"),
        ("2024/done.zip", "imported"),
        ("new.zip", "ready"),
    ]

    report_dir = str(tmp_path / "report")
    options = [
        "--lake-root",
        lake.root,
        "--dataset",
        "minute",
        "--input-dir",
        folder,
        "--output-dir",
        report_dir,
    ]
    cli.main(["inspect-folder", *options])
    assert collect_tuples(spark.read.parquet(report_dir), "path", "finding") == expected
    assert "'ready': {'files': 2," in capsys.readouterr().out
    assert Manifest(spark, lake.location(MINUTE_MANIFEST)).keys().count() == 2
