"""Hex and UTF-8 codecs for payloads, as Column expressions.

Payloads are two prefix characters (never checked) followed by hex of UTF-8
text.  Spark's ``unhex`` pads odd-length input and ``decode`` fails the whole
job on bad bytes, so the shape of the hex is checked first and UTF-8 validity
with ``is_valid_utf8``, which rejects overlong forms and encoded surrogates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_HEX = "bad_hex"
BAD_UTF8 = "bad_utf8"

_HEX_BODY = r"\A[0-9a-fA-F]*+\z"


def hex_body_ok(hex_text: Column) -> Column:
    """True when the text is an even number of hex digits of either case."""
    return (F.length(hex_text) % 2 == 0) & hex_text.rlike(_HEX_BODY)


def prefixed_hex_ok(payload: Column) -> Column:
    """True when the text after two characters of any kind is hex; never null."""
    return F.coalesce((F.length(payload) >= 2) & hex_body_ok(F.substring(payload, 3, 2147483647)), F.lit(False))


def hex_text(payload: Column, shaped: Column) -> Column:
    """The text of a payload that is ``shaped`` as ``prefixed_hex_ok`` asks, untrimmed; null when not UTF-8."""
    return F.when(shaped, F.try_validate_utf8(F.unhex(F.substring(payload, 3, 2147483647)).cast("string")))


def decode_reason(shaped: Column, text: Column) -> Column:
    """Why there is no ``text``: ``bad_hex`` or ``bad_utf8``; null when there is."""
    return F.when(~shaped, F.lit(BAD_HEX)).when(text.isNull(), F.lit(BAD_UTF8))


def decode_prefixed_hex(payload: Column) -> Column:
    """Decode ``payload`` into ``struct(text, reason)``.

    The first two characters are dropped unchecked.  ``reason`` is
    ``bad_hex`` for a null payload, one under two characters, or a rest that is
    not even-length hex; ``bad_utf8`` when the bytes are not valid UTF-8.
    Otherwise ``reason`` is null and ``text`` is the decoded string, untrimmed.
    """
    shaped = prefixed_hex_ok(payload)
    text = hex_text(payload, shaped)
    return F.struct(text.alias("text"), decode_reason(shaped, text).alias("reason"))


def decode_bare_hex(hex_text: Column) -> Column:
    """Decode hex without a prefix into UTF-8 text; null when that fails."""
    raw = F.unhex(hex_text).cast("string")
    return F.when(hex_body_ok(hex_text) & F.is_valid_utf8(raw), raw)


def bare_hex(text: Column) -> Column:
    """The lower-case hex of the UTF-8 bytes of ``text``; that of parts can be joined."""
    return F.lower(F.hex(F.encode(text, "UTF-8")))


def encode_text(text: Column) -> Column:
    """``0x`` followed by the lower-case hex of the UTF-8 bytes of ``text``."""
    return F.concat(F.lit("0x"), bare_hex(text))
