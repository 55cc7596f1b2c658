"""A Spark data source for reading capture files from SQL or ``spark.read``::

    register_pcap(spark)
    spark.read.format("pcap").option("columns", "src,dns_qname").load("hdfs:///captures")

The ``decoder``, ``columns`` and ``strict`` options match those of ``read_captures``. A data source
cannot run jobs during planning, so it creates one partition per file. Prefer ``read_captures`` for
directories with very small or very large files.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from namesift.sources.captures import fail_on, read_splits, warn_of
from namesift.sources.decoders import (
    DECODER_SETTING,
    DEFAULT_DECODER,
    DecoderError,
    Decoding,
)
from namesift.sources.filesystem import glob_files, get_setting, split_paths
from namesift.sources.pieces import Piece
from namesift.workspace import ship_package


def register_pcap(spark: SparkSession) -> None:
    """Register the ``pcap`` format with the session, using the currently configured decoder.

    Python data sources cannot access the session config during planning, so register again after
    changing the decoder setting. Reads fail rather than use a stale decoder.
    """
    ship_package()
    class_attrs = {"session_decoder": spark.conf.get(DECODER_SETTING, DEFAULT_DECODER)}
    spark.dataSource.register(type(PcapSource.__name__, (PcapSource,), class_attrs))


class PcapSource(DataSource):
    """Data source for the capture files at ``path``, with the schema of the selected decoder."""

    session_decoder = DEFAULT_DECODER

    @classmethod
    def name(cls) -> str:
        return "pcap"

    def schema(self) -> StructType:
        columns = self.options.get("columns", "").replace(",", " ").split()
        return from_arrow_schema(self._decoding(columns).schema)

    def reader(self, schema: StructType) -> DataSourceReader:
        strict = self.options.get("strict", "false").lower() == "true"
        assumed_setting = None if "decoder" in self.options else self.session_decoder
        return _PcapReader(
            self.options["path"], self._decoding(schema.names), strict, assumed_setting
        )

    def _decoding(self, columns: list[str]) -> Decoding:
        return Decoding(self.options.get("decoder", self.session_decoder), columns)


class _PcapReader(DataSourceReader):
    def __init__(
        self, paths: str, decoding: Decoding, strict: bool, assumed_setting: str | None
    ):
        self._paths = paths
        self._decoding = decoding
        self._strict = strict
        self._assumed_setting = assumed_setting

    def partitions(self) -> list[InputPartition]:
        files = [
            file for file in glob_files(split_paths(self._paths)) if not file.hidden
        ]
        tasks = [[Piece(file.name, file.path, file.size)] for file in files]
        return [InputPartition(splits) for splits in tasks or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if self._assumed_setting not in (
            None,
            get_setting(DECODER_SETTING) or DEFAULT_DECODER,
        ):
            raise DecoderError(
                f"{DECODER_SETTING} has changed; call register_pcap again"
            )
        return read_splits(
            partition.value, self._decoding, fail_on if self._strict else warn_of
        )
