"""Recover from an interrupted dynamic partition overwrite.

A dynamic overwrite writes all new files to a staging directory inside the table, adds a ``_SUCCESS`` marker,
and then replaces the partitions one at a time. If the application crashes after deleting an old partition but
before moving its replacement into place, that partition's rows exist only in the staging directory. Running
another merge without restoring them would permanently lose the older rows.
"""

import logging

from pyspark.sql import SparkSession

from barhouse import storage

STAGING_PREFIX = ".spark-staging-"

log = logging.getLogger(__name__)


def finish_interrupted_swaps(
    spark: SparkSession, table_location: str, partition_depth: int
) -> None:
    """Move fully staged files into partitions whose old files have already been deleted."""
    for marker_path in storage.glob_paths(
        spark, f"{table_location}/{STAGING_PREFIX}*/_SUCCESS"
    ):
        staging_dir = marker_path.removesuffix("/_SUCCESS")
        write_id = staging_dir.rpartition(STAGING_PREFIX)[2]
        for staged_path in storage.glob_paths(
            spark, staging_dir + "/*=*" * partition_depth + "/part-*"
        ):
            target_path = table_location + staged_path.removeprefix(staging_dir)
            existing_names = storage.iter_entry_names(
                spark, target_path.rpartition("/")[0]
            )
            if all(write_id in name for name in existing_names) and not storage.exists(
                spark, target_path
            ):
                log.warning("restoring %s from an interrupted write", target_path)
                storage.move(spark, staged_path, target_path)
        storage.move(spark, marker_path, f"{staging_dir}/_RECOVERED")
