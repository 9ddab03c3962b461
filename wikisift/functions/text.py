"""Byte-level text cleaning for dump lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One well-formed UTF-8 sequence, written over the ISO-8859-1 view of the
# bytes (each byte is one char U+0000..U+00FF). Ranges follow RFC 3629:
# no overlong forms, no surrogates, nothing above U+10FFFF.
_VALID_UTF8_SEQUENCE = (
    "[\\x00-\\x7F]"
    "|[\\xC2-\\xDF][\\x80-\\xBF]"
    "|\\xE0[\\xA0-\\xBF][\\x80-\\xBF]"
    "|[\\xE1-\\xEC\\xEE\\xEF][\\x80-\\xBF]{2}"
    "|\\xED[\\x80-\\x9F][\\x80-\\xBF]"
    "|\\xF0[\\x90-\\xBF][\\x80-\\xBF]{2}"
    "|[\\xF1-\\xF3][\\x80-\\xBF]{3}"
    "|\\xF4[\\x80-\\x8F][\\x80-\\xBF]{2}"
)
# Keep each valid sequence; any other byte matches the second branch alone.
_KEEP_VALID_OR_DROP_BYTE = f"((?:{_VALID_UTF8_SEQUENCE})++)|[\\x80-\\xFF]"


def _latin1_view(raw: Column) -> Column:
    return F.decode(raw, "ISO-8859-1")


def _cleaned_latin1(raw: Column) -> Column:
    return F.regexp_replace(_latin1_view(raw), _KEEP_VALID_OR_DROP_BYTE, "$1")


def drop_invalid_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, deleting every byte that is not part of a valid
    sequence. Valid characters, a real U+FFFD included, are kept.

    Runs in the JVM: the bytes are viewed one char per byte, invalid bytes
    are removed with a regular expression, and the rest is decoded. Lines
    that are already valid skip the regular expression.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    cleaned = F.decode(F.encode(_cleaned_latin1(c), "ISO-8859-1"), "UTF-8")
    return F.when(F.is_valid_utf8(c), F.decode(c, "UTF-8")).otherwise(cleaned)


def bad_utf8_byte_count(raw: Column | str) -> Column:
    """Number of bytes that drop_invalid_utf8 deletes."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.when(F.is_valid_utf8(c), F.lit(0).cast("bigint")).otherwise(
        (F.length(_latin1_view(c)) - F.length(_cleaned_latin1(c))).cast("bigint"))


def strip_trailing_cr(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, "\r\\z", "")
