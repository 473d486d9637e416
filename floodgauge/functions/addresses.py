"""Numeric conversions for IPv4 addresses and CIDR ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    shiftright,
    substring_index,
    when,
)

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = (
    rf"^{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)


def is_valid_ipv4(ip: Column) -> Column:
    """Return whether the string is exactly four dot-separated octets in the range 0-255."""
    return ip.rlike(_IPV4_PATTERN)


def ipv4_to_long(ip: Column) -> Column:
    """Convert a dotted-decimal address to its 32-bit value, or null if it is invalid."""
    address = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(ip, ".", position), ".", -1)
        address = address * 256 + octet.try_cast("bigint")
    return when(is_valid_ipv4(ip), address)


def format_subnet(address: Column) -> Column:
    """Format the /24 subnet of a numeric address in CIDR notation, such as ``10.4.7.0/24``."""
    octets = [shiftright(address, shift).bitwiseAND(255) for shift in (24, 16, 8)]
    return when(address.isNotNull(), concat_ws(".", *octets, lit("0/24")))


def cidr_address(cidr: Column) -> Column:
    """Return the address part of a CIDR string as an integer, or null if it is invalid."""
    return ipv4_to_long(substring_index(cidr, "/", 1))


def cidr_prefix_length(cidr: Column) -> Column:
    """Return the CIDR prefix length, or null unless it has one or two digits and is at most 32."""
    length = regexp_extract(cidr, r"^[^/]*/(\d{1,2})\z", 1).try_cast("int")
    return when(length <= ADDRESS_BITS, length)
