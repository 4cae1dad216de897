"""Expressions for working with IPv4 addresses as integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"^{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\z"


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer; null for IPv6, space-padded or malformed input."""
    number = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("bigint")
    return F.when(address.rlike(IPV4_PATTERN), number)


def address_block(number: Column, prefix_bits: int = 16) -> Column:
    """Return the network prefix (the leading `prefix_bits` bits) of an integer IPv4 address."""
    return F.shiftright(number, 32 - prefix_bits)
