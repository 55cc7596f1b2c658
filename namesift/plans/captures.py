"""Jobs that read capture files or raw frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from namesift.operators import clients, evidence, infrastructure, inventory, tcp
from namesift.sources.archive import restore_capture_folder
from namesift.sources.captures import read_captures
from namesift.sources.decoders import decode_frames
from namesift.sources.listing import list_files
from namesift.sources.ntp import NtpDecoder
from namesift.sources.tables import read_table
from namesift.workspace import new_output_path

_PACKET = ["file_name", "packet_no", "ts"]
_ADDRESSES = ["src", "dst", "protocol", "src_port", "dst_port"]
_QUESTION = ["dns_is_response", "dns_qtype", "dns_qname", "decode_error"]


def capture_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every captured frame without decoding it, with its bytes hex-encoded."""
    frames = read_captures(spark, restore_capture_folder(spark, data_dir), "frame")
    frame_hex = lower(F.hex("frame")).alias("frame_hex")
    return frames.select(*_PACKET, "link_type", "wire_len", frame_hex)


def capture_scan_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise capture contents and storage size by compression codec."""
    files = list_files(spark, restore_capture_folder(spark, data_dir))
    return inventory.aggregate_by_codec(inventory.compute_file_stats(files))


def capture_scan_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the addresses, protocol and ports of every captured packet."""
    return read_captures(
        spark, restore_capture_folder(spark, data_dir), "ip", [*_PACKET, *_ADDRESSES]
    )


def capture_scan_custom_decoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured NTP packets using a custom decoder."""
    columns = [*_PACKET, "src", "dst", "ntp_version", "ntp_mode", "stratum"]
    return read_captures(
        spark, restore_capture_folder(spark, data_dir), NtpDecoder, columns
    )


def src_qname_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint entropy of source address and query name over all captured packets."""
    pairs = read_captures(
        spark, restore_capture_folder(spark, data_dir), "dns", ["src", "dns_qname"]
    )
    return clients.source_name_entropy(pairs)


def capture_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate captures by decompressed content, and identify the earliest in each group."""
    digests = inventory.compute_content_digests(
        list_files(spark, restore_capture_folder(spark, data_dir))
    )
    return inventory.find_duplicate_files(
        digests, read_table(spark, data_dir, "capture_files")
    )


def top_suffix_capture_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the packets of the top ten suffixes as capture files, and summarise those files."""
    output = output or new_output_path(spark, "evidence")
    evidence.export_top_suffixes(spark, restore_capture_folder(spark, data_dir), output)
    return evidence.summarize_exported_captures(spark, output)


def dns_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the addresses and first DNS question from each row of ``raw_frames``."""
    frames = read_table(spark, data_dir, "raw_frames")
    return decode_frames(frames, "dns", [*_PACKET, *_ADDRESSES, *_QUESTION])


def dns_answer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract address and CNAME records from the DNS responses in ``raw_frames``."""
    return infrastructure.extract_answers(read_table(spark, data_dir, "raw_frames"))


def tcp_dns_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble complete DNS messages from the TCP streams in ``raw_frames``."""
    return tcp.reassemble_dns_messages(read_table(spark, data_dir, "raw_frames"))
