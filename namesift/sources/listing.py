"""List input files as a DataFrame keyed by path."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring, substring_index, when

from namesift.shared_path import SharedPath
from namesift.sources import filesystem
from namesift.sources.compression import CODECS, NO_CODEC
from namesift.sources.filesystem import Paths, split_paths
from namesift.workspace import ship_package


def list_files(
    spark: SparkSession, paths: Paths, *, passed_over: bool = True
) -> DataFrame:
    """List ``file_name``, ``path`` and ``size`` for each file matching ``paths``.

    ``paths`` can be a file, directory, glob pattern or comma-separated list. Listing uses Spark's
    file source, which skips hidden and empty files. These contain no packets, but are listed by
    separate tasks if ``passed_over`` is true. Listing is not recursive. A path that matches
    nothing, or only subdirectories, raises ``FileNotFoundError``.
    """
    patterns = [SharedPath(spark, pattern) for pattern in split_paths(paths)]
    try:
        source_df = spark.read.format("binaryFile").load(
            [path.location() for path in patterns]
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        missing_path = error.getMessageParameters()["path"]
        raise FileNotFoundError(f"no file or folder matches {missing_path}") from None
    if not len(source_df._jdf.inputFiles()):
        for pattern in patterns:
            if pattern.names("[^._]*", last=1):
                raise FileNotFoundError(
                    f"{pattern} holds only folders; add /* to read those"
                )

    files_df = with_file_name(source_df.select("path", col("length").alias("size")))
    files_df = files_df.filter(~is_hidden() & (col("size") > 0))
    if passed_over:
        files_df = files_df.union(list_hidden_and_empty_files(spark, paths))
    may_overlap = len(patterns) > 1 or any("{" in str(pattern) for pattern in patterns)
    return files_df.distinct() if may_overlap else files_df


def list_hidden_and_empty_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the files that Spark's file source skips, reporting each with a size of 0."""
    locations = [
        SharedPath(spark, pattern).location() for pattern in split_paths(paths)
    ]

    def list_skipped_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = filesystem.glob_files(
                locations[index] for index in batch["id"].to_pylist()
            )
            skipped_paths = [
                file.path for file in files if file.hidden or not file.size
            ]
            yield pa.record_batch({"path": pa.array(skipped_paths, pa.string())})

    ship_package()
    num_partitions = min(len(locations), spark.sparkContext.defaultParallelism)
    indices_df = spark.range(len(locations), numPartitions=num_partitions)
    skipped_df = indices_df.mapInArrow(list_skipped_files, "path string")
    return with_file_name(skipped_df.withColumn("size", lit(0).cast("long")))


def with_file_name(files_df: DataFrame) -> DataFrame:
    """Select ``file_name`` (derived from the path), ``path`` and ``size``."""
    return files_df.select(base_name("path").alias("file_name"), "path", "size")


def base_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def is_hidden() -> Column:
    """Return whether ``path`` is a hidden marker or temporary file rather than a capture."""
    return substring(base_name("path"), 1, 1).isin(*filesystem.HIDDEN_FILE_PREFIXES)


def codec() -> Column:
    """Infer the compression codec from the file extension in ``path``."""
    cases = [
        when(col("path").endswith(extension), name)
        for extension, name in CODECS.items()
    ]
    return coalesce(*cases, lit(NO_CODEC))
