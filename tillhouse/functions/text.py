"""Normalisation of codes, names and contact details."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    transform,
    translate,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7

# Maps each accented lowercase Latin letter to its base letter.
_ACCENT_MAP = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def clean_code(column: str) -> Column:
    """Trim and uppercase a key or code, returning null if it is blank."""
    return expr(f"nullif(upper(trim({column})), '')")


def standard_gender(column: str) -> Column:
    """Normalise source gender values to Male, Female or Unknown."""
    code = f"upper(trim({column}))"
    return expr(f"""CASE WHEN {code} IN ('M', 'MALE') THEN 'Male'
                 WHEN {code} IN ('F', 'FEMALE') THEN 'Female'
                 ELSE 'Unknown' END""")


def full_name(first_name: str, last_name: str) -> Column:
    """Join first and last name with a space, returning an empty string if both are missing."""
    return expr(f"trim(concat_ws(' ', {first_name}, {last_name}))")


def usable_email(column: str) -> Column:
    """Trim and lowercase an email address; values with no "@", such as "none", become null."""
    return when(col(column).contains("@"), lower(trim(column)))


def usable_phone(column: str) -> Column:
    """Strip non-digits from a phone number, returning null if too few digits remain."""
    digits = regexp_replace(column, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def bare_letters(column: Column | str) -> Column:
    """Normalise text to unaccented lowercase letters and digits, returning null if none remain."""
    unaccented = translate(
        lower(column), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return nullif(regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), lit(""))


def one_letter_less(column: str) -> Column:
    """Return an array of the string and all its single-character deletion variants.

    Two strings share a variant if they differ by one insertion, deletion, substitution or adjacent
    transposition, so typos can be matched by equality instead of pairwise comparison.
    """
    text = col(column)
    variants = transform(
        sequence(lit(1), length(text) + 1),
        lambda position: overlay(text, lit(""), position, lit(1)),
    )
    return array_distinct(variants)
