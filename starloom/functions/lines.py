"""TSV line parsing. Every tab is a delimiter; quotes and backslashes are treated as literal characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import column_names_array_sql
from starloom.functions.parsing import parse_iso_date
from starloom.schemas import SOURCE_COLUMNS


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving trailing empty fields."""
    return F.expr(rf"split({line}, '\t')")


def count_fields(line: str) -> Column:
    """Count the fields in a line without splitting it."""
    return F.expr(rf"octet_length({line}) - octet_length(replace({line}, '\t')) + 1")


def is_blank(line: str) -> Column:
    """Check whether a line contains only spaces and tabs."""
    # The comparison short-circuits on the first byte for nearly every line, avoiding the copy made by trim.
    return F.expr(rf"{line} < '!' AND trim(LEADING ' \t' FROM {line}) = ''")


def detect_header_drift(header: str) -> dict[str, Column]:
    """Compare a header array to the source columns and return missing and unknown names as comma-separated lists."""
    expected = column_names_array_sql(SOURCE_COLUMNS)
    return {
        "missing_columns": F.expr(
            f"array_join(sort_array(array_except({expected}, {header})), ',')"
        ),
        "unknown_columns": F.expr(
            f"array_join(sort_array(array_except({header}, {expected})), ',')"
        ),
    }


def get_field_by_name(name: str, header: str, fields: str) -> Column:
    """Return the field at the first header position matching `name`, or null if there is none."""
    return F.expr(f"get({fields}, int(array_position({header}, '{name}')) - 1)")


def has_tabs_in_body(header: str, fields: str) -> Column:
    """Check whether a line has extra fields that can safely be attributed to tabs embedded in the review body.

    This requires that the body and date are the last two columns, the rating field holds a valid
    rating, and the last field is a valid date.
    """
    has_overflow = F.expr(
        f"size({fields}) > size({header}) AND slice({header}, -2, 2) = array('review_body', 'review_date')"
    )
    has_rating = get_field_by_name("star_rating", header, fields).isin(*"12345")
    return F.coalesce(
        has_overflow
        & has_rating
        & parse_iso_date(f"element_at({fields}, -1)").isNotNull(),
        F.lit(False),
    )


def repair_trailing_fields(header: str, fields: str) -> dict[str, Column]:
    """Recover the `review_body` and `review_date` strings, replacing each tab embedded in the body with a space."""
    body_pos = f"int(array_position({header}, 'review_body'))"
    return {
        "review_body": F.expr(
            f"array_join(slice({fields}, {body_pos}, size({fields}) - {body_pos}), ' ')"
        ),
        "review_date": F.expr(f"element_at({fields}, -1)"),
    }
