"""Common packet filters and projections that the analyses build on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit

from namesift.functions import names
from namesift.functions.names import DEFAULT_LEVEL


def dns_packets(packets: DataFrame) -> DataFrame:
    """Return packets with a query name, including queries, responses and duplicates."""
    return packets.filter(col("dns_qname").isNotNull())


def queries(packets: DataFrame) -> DataFrame:
    """Return DNS queries. The client address is in ``src``."""
    return dns_packets(packets).filter(~col("dns_is_response"))


def filter_client_queries(packets: DataFrame) -> DataFrame:
    """Return DNS queries with a non-null client address."""
    return queries(packets).filter(col("src").isNotNull())


def filter_responses(packets: DataFrame) -> DataFrame:
    """Return DNS responses. The client address is in ``dst``."""
    return dns_packets(packets).filter(col("dns_is_response"))


def explode_answer_records(packets: DataFrame, *record_types: int) -> DataFrame:
    """Return one row per answer of the given types with non-null ``rdata``, plus packet columns."""
    records = packets.select("*", inline("dns_answers")).drop("dns_answers")
    return records.filter(col("rtype").isin(*record_types) & col("rdata").isNotNull())


def with_name_and_suffix(packets: DataFrame, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Add canonical ``name`` and ``suffix``, keeping only names with more than ``level`` labels.

    Used by the entropy report: names are case-sensitive, and bare suffixes are excluded.
    """
    filtered = packets.filter(names.is_deeper_than("dns_qname", level))
    with_name = filtered.withColumn(
        "name", _as_non_nullable(names.canonical("dns_qname"))
    )
    return with_name.withColumn("suffix", names.last_labels("name", level))


def with_name_and_domain(df: DataFrame, name_col: str = "dns_qname") -> DataFrame:
    """Add normalised ``name`` and two-label ``domain``, keeping only names with two or more labels.

    Used by the detectors: names are case-insensitive, and bare domains are included.
    """
    filtered = df.filter(names.canonical(name_col).contains("."))
    with_name = filtered.withColumn(
        "name", _as_non_nullable(names.normalised(name_col))
    )
    return with_name.withColumn("domain", names.last_labels("name", 2))


def client_domain_links(packets: DataFrame) -> DataFrame:
    """Return the distinct pairs of client (``src``) and queried ``domain``."""
    return (
        with_name_and_domain(filter_client_queries(packets))
        .select("src", "domain")
        .distinct()
    )


def _as_non_nullable(name: Column) -> Column:
    """Mark ``name`` non-nullable so downstream joins don't add null checks that recompute it."""
    return coalesce(name, lit(""))
