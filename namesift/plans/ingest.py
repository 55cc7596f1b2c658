"""Jobs that ingest and validate packets."""

from pyspark.sql import DataFrame, SparkSession

from namesift.ingest.packets import ingest_captures, get_load_status
from namesift.ingest.validation import validate_packets
from namesift.plans import sql_terms as sql
from namesift.sources.archive import restore_capture_folder
from namesift.sources.tables import table_path
from namesift.workspace import new_output_path


def capture_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the capture files, write a packet table, and return each file's load status."""
    output = output or new_output_path(spark, "packet-store")
    capture_dir = restore_capture_folder(spark, data_dir)
    ingest_captures(spark, capture_dir, output)
    return get_load_status(spark, capture_dir, output)


def packet_log_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the decoded packets into clean and quarantined sets, and count outcomes per sensor."""
    output = output or new_output_path(spark, "validated")
    return validate_packets(spark, table_path(data_dir, "packet_log"), output)


PACKET_LOG_VALIDATION_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, packet_no) AS copy,
           CASE WHEN ends_with(dns_qname, '.') THEN dns_qname[:-2] ELSE dns_qname END AS bare
    FROM packet_log)
SELECT sensor_id,
       CASE WHEN copy > 1 THEN 'repeat'
            WHEN decode_error IS NOT NULL THEN 'undecodable'
            WHEN dns_qname IS NULL THEN 'not_dns'
            WHEN NOT ({sql.arrived_within(720)}) THEN 'bad_clock'
            WHEN src IS NULL THEN 'no_source'
            WHEN dns_qname <> '.' AND (length(bare) > 253 OR regexp_matches(bare, '[^!-~]')
                OR list_bool_or([length(l) NOT BETWEEN 1 AND 63 FOR l IN string_split(bare, '.')]))
                THEN 'bad_name'
            ELSE 'clean' END AS outcome,
       count(*) AS packets
FROM numbered GROUP BY ALL
"""
