"""Normalization of taxpayer ids and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

PERSON_DIGITS, COMMITTEE_DIGITS = 11, 14

# Accented uppercase letters used in Portuguese and Spanish names, and their ASCII equivalents.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"


def normalize_id(text: Column) -> Column:
    """Strip punctuation and whitespace and restore leading zeros. Return null for malformed or all-zero ids."""
    digits = regexp_replace(text, r"[\s./-]", "")
    width = when(length(digits) <= PERSON_DIGITS, PERSON_DIGITS).otherwise(
        COMMITTEE_DIGITS
    )
    is_valid = digits.rlike(rf"\A(?!0+\z)[0-9]{{1,{COMMITTEE_DIGITS}}}\z")
    return when(is_valid, lpad(digits, width, "0"))


def normalize_name(name: Column) -> Column:
    """Uppercase a name, strip accents and punctuation, and sort its words. Return null if no words remain."""
    unaccented = regexp_replace(
        translate(upper(name), ACCENTED, UNACCENTED), r"\p{M}", ""
    )
    words = regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0)
    return nullif(array_join(sort_array(words), " "), lit(""))


def hash_deletion_variants(key: Column) -> Column:
    """Hash a string and each of its single-character deletions. Strings within one edit share a variant."""
    return transform(
        sequence(lit(0), length(key)),
        lambda prefix_length: xxhash64(
            concat(left(key, prefix_length), substr(key, prefix_length + 2))
        ),
    )
