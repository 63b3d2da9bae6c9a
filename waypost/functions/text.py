"""Trimming and strict parsing of string columns. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed by trimming: space, tab, carriage return and line feed.
PADDING_CHARS = " \t\r\n"

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def trim_padding(text: Column | str) -> Column:
    """Strip leading and trailing ``PADDING_CHARS`` from ``text``."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null or empty after trimming."""
    return F.coalesce(trim_padding(text) == "", F.lit(True))


def parse_identifier(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits as a BIGINT. Return null for any other value."""
    trimmed = trim_padding(text)
    return F.when(trimmed.rlike(_ID_PATTERN), trimmed.try_cast("bigint"))


def parse_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss[.ffffff]`` as a TIMESTAMP_NTZ. Return null if it is not a valid timestamp."""
    trimmed = trim_padding(text)
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
