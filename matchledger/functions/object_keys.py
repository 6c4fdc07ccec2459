"""Parsing of object keys in the format ``<root>/<feed>/day=yyyyMMdd/<name>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNESCAPED_PERCENT = r"%(?![0-9A-Fa-f]{2})"
_SURROGATE_LEAD_BYTE = r"(?i)%ED(?=%[AB])"
_DAY_SEGMENT = r"(?:\A|/)day=([0-9]{8})(?:/|\z)"


def decode_key(key: Column | str) -> Column:
    """URL-decode a notification's object key once, without failing on malformed input.

    ``+`` is a space, ``%xx`` is a UTF-8 byte, any other ``%`` is preserved, and invalid UTF-8
    becomes U+FFFD. The JVM emits one U+FFFD per encoded surrogate whereas Unicode recommends one
    per byte, so the lead byte is first replaced with a byte that is invalid on its own.
    """
    escaped = F.regexp_replace(key, _UNESCAPED_PERCENT, "%25")
    return F.url_decode(F.regexp_replace(escaped, _SURROGATE_LEAD_BYTE, "%FF"))


def extract_feed(key: Column | str) -> Column:
    """Return the feed (second segment) of a decoded key, or null if the key has no slash."""
    return F.get(F.split(key, "/", 3), 1)


def extract_day(key: Column | str) -> Column:
    """Return the value of the key's first ``day=yyyyMMdd`` segment, or null if there is none."""
    return F.nullif(F.regexp_extract(key, _DAY_SEGMENT, 1), F.lit(""))
