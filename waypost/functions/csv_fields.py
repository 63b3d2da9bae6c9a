"""Strict CSV line parsing. Spark's built-in parser silently repairs malformed quoting, so it cannot report it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field either contains no commas or quotes, or is fully quoted with inner quotes doubled. Possessive
# quantifiers avoid backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def strip_line_ending(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def extract_leading_fields(line: Column) -> Column:
    """Extract the fields that precede the first malformed one, preserving their quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def is_well_formed(line: Column, fields: Column) -> Column:
    """Check whether ``fields``, as returned by ``extract_leading_fields``, cover the entire line."""
    return F.array_join(fields, ",") == line


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
