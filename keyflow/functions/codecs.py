"""Byte and text codecs as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; each maximal ill-formed subsequence becomes U+FFFD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def utf8_valid(c: Column | str) -> Column:
    """True for well-formed UTF-8 bytes, false otherwise, null for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.is_valid_utf8(c.cast("string"))


def text_or_null_word(c: Column) -> Column:
    """Text as a console prints it: a null becomes the four letters ``null``."""
    return F.coalesce(c, F.lit("null"))


def upper_text(text: Column) -> Column:
    """Upper case by full Unicode mapping (``ß`` -> ``SS``), whatever the JVM's locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def byte_length(c: Column | str) -> Column:
    """Length in bytes, null counting 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("long")


def long_from_be_bytes(c: Column | str) -> Column:
    """8 big-endian bytes read as a two's complement long; null for other lengths."""
    c = F.col(c) if isinstance(c, str) else c
    # conv to base -10 gives the signed reading of the 64-bit pattern
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def long_to_be_bytes(c: Column | str) -> Column:
    """A long as 8 big-endian bytes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unhex(F.lpad(F.hex(c), 16, "0"))
