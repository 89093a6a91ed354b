"""Strict parsers for numbers and dates. Malformed input is parsed as null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract, replace, when

INTEGER_PATTERN = r"\A *([+-]?[0-9]{1,18}) *\z"
AMOUNT_PATTERN = r"\A *([+-]?[0-9]{1,15}(?:[.,][0-9]+)?) *\z"
DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to 18 digits, ignoring leading and trailing spaces."""
    return regexp_extract(text, INTEGER_PATTERN, 1).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount with a decimal comma or point, rounding to cents (half away from zero).

    Thousands separators and currency symbols are not supported, since ``1.234`` would be ambiguous.
    """
    number = regexp_extract(text, AMOUNT_PATTERN, 1)
    return replace(number, lit(","), lit(".")).try_cast("decimal(18,2)")


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``dd/MM/yyyy`` format, independent of the session time zone."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))
