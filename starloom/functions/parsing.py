"""Parse typed values from raw strings.

Malformed input returns null instead of raising an error, regardless of ANSI mode. Each cast is
guarded by a regex because Spark's casts alone are both too lenient (exponents, control characters
as padding) and too strict (integers with a fractional part) for the source data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer part of a decimal number, with an optional sign and surrounding spaces.
INTEGER_PART_PATTERN = r"^ *[+-]?[0-9]+(?=(\.[0-9]*)? *\z)"
# yyyy, yyyy-m or yyyy-m-d with optional surrounding spaces; a time may follow the day. Year 0 is invalid.
LENIENT_DATE_PATTERN = (
    r"^ *(?!0000)[0-9]{4}((-[0-9]{1,2})? *\z|-[0-9]{1,2}-[0-9]{1,2}([ T]|\z))"
)
# Exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An optional sign and up to 18 digits, which always fit in a bigint.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"
# Prefix of the category partition directories in the raw zone.
CATEGORY_PARTITION_PREFIX = "product_category="


def present_text(column: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.expr(f"CASE WHEN {column} <> '' THEN {column} END")


def parse_integer(column: str, sql_type: str) -> Column:
    """Parse an integer, truncating any fractional part; return null if malformed or out of range for `sql_type`."""
    # Fast path: most ratings and vote counts are a single digit and can skip the regex.
    digits = f"if(octet_length({column}) = 1, {column}, regexp_substr({column}, r'{INTEGER_PART_PATTERN}'))"
    return F.expr(f"try_cast({digits} AS {sql_type})")


def loose_date(column: str) -> Column:
    """Parse a valid date with optional padding, month and day; missing parts default to 1."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{LENIENT_DATE_PATTERN}' THEN try_cast({column} AS DATE) END"
    )


def parse_iso_date(column: str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    well_formed = (
        f"octet_length({column}) = 10 AND {column} RLIKE r'{ISO_DATE_PATTERN}'"
    )
    return F.expr(f"CASE WHEN {well_formed} THEN try_cast({column} AS DATE) END")


def is_plain_integer(column: str) -> Column:
    """Check whether a string is an integer of up to 18 digits with no surrounding characters."""
    return F.expr(
        f"octet_length({column}) <= 19 AND {column} RLIKE r'{PLAIN_INTEGER_PATTERN}'"
    )


def yes_no(column: str) -> Column:
    """Parse a Y/N flag: true for exactly 'Y', false for exactly 'N', otherwise null."""
    return F.expr(f"CASE {column} WHEN 'Y' THEN true WHEN 'N' THEN false END")


def extract_category_from_path(column: str) -> Column:
    """Extract the category partition value from a raw file path without decoding it; return null if absent."""
    category = f"regexp_extract({column}, '{CATEGORY_PARTITION_PREFIX}([^/]*)')"
    return F.expr(
        f"CASE WHEN contains({column}, '{CATEGORY_PARTITION_PREFIX}') THEN {category} END"
    )
