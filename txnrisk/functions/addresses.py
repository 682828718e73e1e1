"""Conversions between dotted and numeric IPv4 addresses."""

from __future__ import annotations

from pyspark.sql.types import DataType, DoubleType, NumericType

# One to four dot-separated octets of up to three digits, each optionally surrounded by spaces.
DOTTED_IP_PATTERN = r"\A *+[0-9]{1,3}+ *+(?:\. *+[0-9]{1,3}+ *+){0,3}+\z"
# A single number with too many digits to be the first octet of a dotted address.
NUMERIC_IP_PATTERN = r"\A[0-9]{4,}+(?:\.[0-9]++)?\z"
MAX_IP_NUMBER = 2**32 - 1


def ip_to_number(address: str, data_type: DataType) -> str:
    """Convert a dotted or numeric address to an integer, or null if it is invalid.

    Missing octets default to 0, so '1.2' is 16908288, and octets may exceed 255. Numeric addresses are
    rounded down.
    """
    if isinstance(data_type, NumericType):
        return f"IF({address} >= 0 AND {address} < {MAX_IP_NUMBER + 1}, CAST(floor({address}) AS BIGINT), NULL)"
    octets = f"IF({address} RLIKE r'{DOTTED_IP_PATTERN}', CAST(split({address}, r'\\.') AS ARRAY<BIGINT>), NULL)"
    lower_octets_sum = " + ".join(
        f"coalesce(get({octets}, {i}), 0) * {256 ** (3 - i)}" for i in (1, 2, 3)
    )
    return f"(get({octets}, 0) * {256**3} + {lower_octets_sum})"


def number_to_ip(value: str) -> str:
    """Round a double down and format it as a dotted address, or null if it is outside the IPv4 range."""
    number = ip_to_number(value, DoubleType())
    return (
        "("
        + " || '.' || ".join(
            f"string(({number} >> {shift}) & 255)" for shift in (24, 16, 8, 0)
        )
        + ")"
    )


def normalize_ip(address: str) -> str:
    """Convert a numeric address string, such as '3232235777.0', to dotted form; leave other strings unchanged."""
    number = f"IF({address} RLIKE r'{NUMERIC_IP_PATTERN}', double({address}), NULL)"
    return f"coalesce({number_to_ip(number)}, {address})"
