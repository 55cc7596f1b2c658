"""Column expressions for parsing IPv4 and IPv6 addresses and CIDR blocks.

Addresses are represented as strings of 32 or 128 bits. A CIDR block is then a string prefix, so
Spark can test containment with an equi-join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    length,
    lpad,
    regexp_extract,
    rpad,
    split,
    substring_index,
    transform,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = r"[0-9A-Fa-f]{1,4}"
_HEAD = rf"{_GROUP}(?::{_GROUP}){{0,6}}"
_TAIL = rf"(?:{_GROUP}:){{0,7}}(?:{_GROUP}|{_IPV4})"
_IPV6 = rf"{_TAIL}|(?:{_HEAD})?::(?:{_TAIL})?"
_BLOCK = r"\A([^/]+)/(\d{1,3})\z"


def address_to_bits(address: Column) -> Column:
    """Convert an address to a string of 32 or 128 binary digits, or null if it is malformed."""
    head = _hextets_to_bits(substring_index(address, "::", 1))
    tail = _hextets_to_bits(substring_index(address, "::", -1))
    expanded = when(
        length(head) + length(tail) < 128,
        concat(rpad(head, 128 - length(tail), "0"), tail),
    )
    ipv6 = when(address.contains("::"), expanded).when(length(head) == 128, head)
    return when(address.rlike(rf"\A{_IPV4}\z"), _octets_to_bits(address)).when(
        address.rlike(rf"\A(?:{_IPV6})\z"), ipv6
    )


def cidr_address(cidr: Column | str) -> Column:
    """Extract the address from ``address/length``, or an empty string if there is no match."""
    return regexp_extract(cidr, _BLOCK, 1)


def cidr_prefix_length(cidr: Column | str) -> Column:
    """Extract the prefix length from ``address/length``, or null if there is no match."""
    return regexp_extract(cidr, _BLOCK, 2).try_cast("int")


def _octets_to_bits(ipv4: Column) -> Column:
    octets = transform(
        split(ipv4, r"\."), lambda octet: lpad(conv(octet, 10, 2), 8, "0")
    )
    return array_join(octets, "")


def _hextets_to_bits(hextets: Column) -> Column:
    def group_to_bits(group: Column) -> Column:
        return when(group.contains("."), _octets_to_bits(group)).when(
            group != "", lpad(conv(group, 16, 2), 16, "0")
        )

    return array_join(transform(split(hextets, ":"), group_to_bits), "")
