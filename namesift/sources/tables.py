"""Schemas and readers for the Parquet tables in a data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

PACKET_LOG_SCHEMA = {
    "file_name": "string",
    "packet_no": "bigint",
    "sensor_id": "bigint",
    "ts": "timestamp",
    "arrived_at": "timestamp",
    "wire_len": "bigint",
    "src": "string",
    "dst": "string",
    "protocol": "string",
    "src_port": "int",
    "dst_port": "int",
    "decode_error": "string",
    "dns_txid": "int",
    "dns_is_response": "boolean",
    "dns_qtype": "int",
    "dns_qname": "string",
    "dns_rcode": "int",
    "dns_answers": "array<struct<rname: string, rtype: int, ttl: bigint, rdata: string>>",
}

TABLE_SCHEMAS = {
    "packet_log": PACKET_LOG_SCHEMA,
    "capture_files": {
        "file_name": "string",
        "sensor_id": "bigint",
        "arrived_at": "timestamp",
        "file_bytes": "binary",
    },
    "raw_frames": {
        "file_name": "string",
        "packet_no": "bigint",
        "ts": "timestamp",
        "link_type": "int",
        "wire_len": "bigint",
        "frame": "binary",
    },
    "domain_verdicts": {
        "verdict_id": "bigint",
        "domain_name": "string",
        "verdict": "string",
        "reviewed_at": "timestamp",
    },
    "domain_lists": {
        "entry_id": "bigint",
        "list_kind": "string",
        "listed_name": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    "sensors": {"sensor_id": "bigint", "sensor_name": "string", "site": "string"},
    "networks": {"network_id": "bigint", "cidr": "string", "org_unit": "string"},
    "suffix_rules": {"rule_text": "string"},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def read_with_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table with the given schema, raising an error if any column is missing.

    By default Spark fills a missing column with nulls, which gives plausible but wrong scores.
    """
    actual_columns = set(spark.read.parquet(path).columns)
    missing = [name for name in schema if name not in actual_columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(to_ddl(schema)).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data folder with its declared schema."""
    return read_with_schema(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_packet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of decoded packets."""
    return read_table(spark, data_dir, "packet_log")
