"""Write packets to new capture files."""

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from namesift.shared_path import SharedPath, fail_if_exists
from namesift.sources import filesystem, pcap
from namesift.workspace import ship_package


def write_captures(frames: DataFrame, output_dir: str, file_prefix: Column) -> None:
    """Write rows with ``ts``, ``link_type``, ``wire_len`` and ``frame`` to a new directory.

    Each file holds the packets for one ``file_prefix`` and link type, sorted by timestamp, and is
    named ``<file_prefix>-link<type>-<part>.pcap``. Large groups are range-partitioned by timestamp
    across tasks, so their part files sort chronologically by name. Range partitioning samples the
    input, so materialise it first if it is expensive to compute. A ``_SUCCESS`` marker is written
    on completion.
    """
    spark = frames.sparkSession
    fail_if_exists(spark, output_dir)
    output_dir = SharedPath(spark, output_dir).location()
    filesystem.make_folder(output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for (stem, link_type), slices in groupby(
            _split_batches_by_file(batches), _get_file_key
        ):
            with filesystem.create_whole(
                f"{output_dir}/{stem}-{partition_id:06d}.pcap"
            ) as file:
                file.write(pcap.encode_header(link_type))
                for batch_slice in slices:
                    file.write(pcap.encode_records(batch_slice))
            yield pa.record_batch({"stem": [stem]})

    ship_package()
    stem = concat(file_prefix, lit("-link"), col("link_type").cast("string"))
    (
        frames.select(stem.alias("stem"), "ts", "link_type", "wire_len", "frame")
        .repartitionByRange("stem", "ts", F.hash("frame"))
        .sortWithinPartitions("stem", "ts")
        .mapInArrow(write_partition, "stem string")
        .write.format("noop")
        .mode("append")
        .save()
    )
    with filesystem.create_whole(f"{output_dir}/_SUCCESS"):
        pass


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["stem"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            yield batch[start:end]


def _get_file_key(run: pa.RecordBatch) -> tuple[str, int]:
    return run["stem"][0].as_py(), run["link_type"][0].as_py()
