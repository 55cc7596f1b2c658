"""Restore capture directories from archive tables that hold one row per file."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from namesift.shared_path import SharedPath
from namesift.sources import filesystem
from namesift.sources.tables import read_table
from namesift.workspace import new_scratch_path, ship_package


def restore_folder(archive: DataFrame, output_dir: str) -> str:
    """Write each row's ``file_bytes`` to ``output_dir/file_name`` and return the directory URI.

    The executors write each file atomically, so it is safe to restore into a directory that a
    streaming query is monitoring.
    """
    output_dir = SharedPath(archive.sparkSession, output_dir).location()
    filesystem.make_folder(output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(
                        f"{name!r} is not the name of a file within one folder"
                    )
                with filesystem.create_whole(f"{output_dir}/{name}") as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_name"])

    ship_package()
    written = archive.select("file_name", "file_bytes").mapInArrow(
        write_partition, "file_name string"
    )
    written.write.format("noop").mode("append").save()
    return output_dir


def restore_capture_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``capture_files`` table to a scratch directory and return its URI."""
    archive = read_table(spark, data_dir, "capture_files")
    return restore_folder(archive, new_scratch_path(spark, "captures"))
