"""Strict parsing of the tokens found in dumps, state files and user-supplied arguments.

Patterns end in `\\z` because Java's `$` also matches before a final line separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace separates tokens: a non-breaking space is part of a title.
TOKEN = r"[^ \t\n\r\f]+"
NON_FIRST_TOKEN = rf"(?<=[^ \t\n\r\f])[ \t\n\r\f]+({TOKEN})"
WHOLE_NUMBER = r"^[0-9]+\z"
DECIMAL_NUMBER = r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Scheme, optional credentials through the last "@", then the host up to a port, path, query or fragment.
URL_HOST = r"^(?i:https?|ftp)://(?:[^/?#]*@)?([^/?#:]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokens(text: Column) -> Column:
    """Split text on whitespace, omitting empty tokens."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def tokens_after_tag(line: Column) -> Column:
    """Return all tokens but the first."""
    return F.regexp_extract_all(line, F.lit(NON_FIRST_TOKEN), 1)


def token_after_tag(line: Column) -> Column:
    """Return the second token, or an empty string."""
    return F.regexp_extract(line, NON_FIRST_TOKEN, 1)


def join_with_spaces(items: Column | str) -> Column:
    """Join an array with single spaces."""
    return F.array_join(items, " ")


def parse_unsigned_bigint(text: Column) -> Column:
    """Parse ASCII digits as a bigint; return null for anything else, including overflow."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def parse_unsigned_double(text: Column) -> Column:
    """Parse an unsigned decimal such as `0.15` or `1.0E7`; return null for anything else, including overflow."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & (value < float("inf")), value)


def url_host(url: Column) -> Column:
    """Return the host of an HTTP(S) or FTP URL with ASCII letters lowercased, or an empty string for other text."""
    return F.translate(
        F.regexp_extract(url, URL_HOST, 1), UPPER_CASE, UPPER_CASE.lower()
    )
