"""Normalize free-text addresses, emails and phone numbers in the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE_DIGITS = 10

# Matches the suffix of an address like "street, Town, RR 12345". Captures town and region code.
_ADDRESS_SUFFIX_PATTERN = r",([^,]*+), *+([A-Za-z]{2}) [0-9]{5} *+\z"


def extract_town(address: Column) -> Column:
    """Return the uppercased town, or null if the address suffix does not match the pattern."""
    return _extract_address_part(address, 1)


def extract_region(address: Column) -> Column:
    """Return the uppercased two-letter region code, or null as in :func:`extract_town`."""
    return _extract_address_part(address, 2)


def normalize_email(email: Column) -> Column:
    """Trim and lowercase the email. Values without ``@`` are placeholders and become null."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def normalize_phone(phone: Column) -> Column:
    """Return the last ten digits before any extension, or null if there are fewer."""
    digits = F.regexp_replace(phone, r"(?s)[xX].*|[^0-9]", "")
    return F.when(
        F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))
    )


def _extract_address_part(address: Column, group: int) -> Column:
    part = F.upper(F.trim(F.regexp_extract(address, _ADDRESS_SUFFIX_PATTERN, group)))
    return F.when(address.rlike(_ADDRESS_SUFFIX_PATTERN), part)
