"""Helpers to build, write and read the tables in a data directory without Spark."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from namesift.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2024, 3, 4, tzinfo=UTC)

_ANSWER_TYPE = pa.struct(
    {"rname": pa.string(), "rtype": pa.int32(), "ttl": pa.int64(), "rdata": pa.string()}
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS["packet_log"]["dns_answers"]: pa.list_(_ANSWER_TYPE),
}

_packet_counter = count(1)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test week."""
    return START + timedelta(**offset)


def query(name: str | None, ts: datetime = START, **fields) -> dict:
    """Build a packet log row with a unique packet number, arriving one minute after ``ts``."""
    return {
        "file_name": "log",
        "packet_no": next(_packet_counter),
        "sensor_id": 1,
        "ts": ts,
        "arrived_at": ts + timedelta(minutes=1),
        "wire_len": 80,
        "src": "10.0.0.1",
        "dst": "192.0.2.53",
        "protocol": "UDP",
        "src_port": 40000,
        "dst_port": 53,
        "dns_txid": 7,
        "dns_is_response": False,
        "dns_qtype": 1,
        "dns_qname": name,
        **fields,
    }


def build_response(
    query_row: dict, delay: timedelta = timedelta(milliseconds=20), **fields
) -> dict:
    """Build the DNS response row that matches ``query_row``."""
    response_fields = {
        "src": query_row["dst"],
        "dst": query_row["src"],
        "src_port": query_row["dst_port"],
        "dst_port": query_row["src_port"],
        "dns_txid": query_row["dns_txid"],
        "dns_is_response": True,
        "dns_rcode": 0,
        "dns_answers": [],
    }
    return query(
        query_row["dns_qname"], query_row["ts"] + delay, **{**response_fields, **fields}
    )


def to_arrow(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def to_spark(
    spark: SparkSession, rows: list[dict], table: str = "packet_log"
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def write_data_dir(folder: Path, **rows: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(table, rows.get(table, [])), table_path(str(folder), table)
        )
    return str(folder)


def read_rows(data_dir: str, table: str = "packet_log") -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table()
