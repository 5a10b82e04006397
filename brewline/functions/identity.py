"""Normalization and masking for personally identifiable information (PII)."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD_DIGITS = 16

_EMAIL_FIELD_PATTERN = r"""(["'])email\1\s*:\s*\1(.*?)(?:(?<!\\)\1|$)"""


def empty_as_null(text: str | Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_email(email_col: str | Column = "email") -> Column:
    """Trim surrounding spaces and lowercase ASCII letters; null if the result is empty."""
    return empty_as_null(
        F.translate(F.trim(email_col), string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_emails(payload_col: str = "payload") -> Column:
    """Extract all email field values from JSON that may be truncated, nested or single-quoted."""
    matches = F.regexp_extract_all(payload_col, F.lit(_EMAIL_FIELD_PATTERN), 2)

    def unescape_json(text: Column) -> Column:
        return F.coalesce(
            F.get_json_object(F.format_string('["%s"]', text), "$[0]"), text
        )

    return F.transform(matches, unescape_json)


def normalize_card_number(card_col: str = "ccnum") -> Column:
    """Strip non-digits from a card number; null unless exactly 16 digits remain."""
    digits = F.regexp_replace(card_col, "[^0-9]+", "")
    return F.when(F.octet_length(digits) == CARD_DIGITS, digits)


def card_last4(text: str | Column) -> Column:
    """Return the last four digits of the first run of 12 or more digits; null if there is none."""
    return empty_as_null(F.right(F.regexp_extract(text, "[0-9]{12,}", 0), F.lit(4)))


def account_token(account_col: str, secret: str) -> Column:
    """Return a deterministic token that cannot be linked to the account without the secret."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), empty_as_null(account_col)), 256)
