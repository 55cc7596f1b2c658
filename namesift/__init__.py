"""Entropy analytics for DNS traffic, on Spark.

The most commonly used functions are re-exported here::

    from namesift import read_captures, suffix_entropy, top_suffixes

    packets = read_captures(spark, "hdfs:///captures", columns=["dns_qname"])
    top_suffixes(suffix_entropy(packets, level=2)).show()
"""

from namesift.operators.entropy import entropy
from namesift.operators.names import overall_entropy
from namesift.operators.ranking import top_suffixes
from namesift.operators.suffixes import suffix_entropy
from namesift.report import report_on_captures, report_on_table
from namesift.sources.captures import read_captures
from namesift.sources.data_source import register_pcap
from namesift.sources.decoders import decode_frames

__all__ = [
    "decode_frames",
    "entropy",
    "overall_entropy",
    "read_captures",
    "register_pcap",
    "report_on_captures",
    "report_on_table",
    "suffix_entropy",
    "top_suffixes",
]
