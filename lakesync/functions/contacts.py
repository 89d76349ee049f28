"""Derive contact details and normalize names, email addresses and phone numbers for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    soundex,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# Lowercase accented Latin letters and their ASCII replacements, matched by position.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def name_part(full_name: Column, index: int) -> Column:
    """Split a name on each space and return the token at the zero-based ``index``, or null if out of range."""
    return get(split(full_name, " "), index)


def email_from_names(first_name: Column, last_name: Column) -> Column:
    """Build a lowercase first.last@last.com address, omitting any null name and its separator."""
    first = lower(first_name)
    last = lower(last_name)
    local_part = concat_ws(".", first, last)
    domain = concat_ws(".", last, lit("com"))
    return concat(local_part, lit("@"), domain)


def blank_to_null(text: Column, *placeholders: str) -> Column:
    """Replace empty strings and ``placeholders`` with null."""
    return when(~text.isin("", *placeholders), text)


def normalize_case(text: Column) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces."""
    return lower(trim(text))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase ``text``, strip common accents and remove non-alphanumeric characters."""
    return regexp_replace(
        translate(lower(text), _ACCENTED, _UNACCENTED), r"[^\p{L}\p{N}]+", ""
    )


def name_forms(name: Column) -> list[Column]:
    """Return the normalized name and its Soundex code, which tolerates many misspellings."""
    normalized = normalize_alphanumeric(name)
    return [normalized, soundex(normalized)]


def email_forms(email: Column) -> list[Column]:
    """Return the normalized email address and its local part without the +tag or punctuation."""
    normalized = normalize_case(email)
    return [
        normalized,
        normalize_alphanumeric(
            substring_index(substring_index(normalized, "@", 1), "+", 1)
        ),
    ]


def phone_forms(phone: Column) -> list[Column]:
    """Return all digits of a phone number and its last seven digits, which exclude country and area codes."""
    digits = regexp_replace(phone, r"\D+", "")
    return [digits, substring(digits, -7, 7)]


def address_forms(address: Column) -> list[Column]:
    """Return the normalized full address and street address (the part before the first comma)."""
    return [
        normalize_alphanumeric(address),
        normalize_alphanumeric(substring_index(address, ",", 1)),
    ]
