"""Integer expressions with JVM semantics: lenient parsing, 32-bit wrap-around and
big-endian wire encoding."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more decimal digits of any script, nothing else.
STRICT_INT_TEXT = r"^[+-]?\p{Nd}+\z"


def _decimal_digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII equivalent.

    Built from the Unicode database so ``translate`` can normalise digits of any
    script before an ordinary integer cast.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


# Non-ASCII decimal digits of every script, and the ASCII digit each stands for.
NON_ASCII_DIGITS, ASCII_DIGITS = _decimal_digit_translation()

_INT_RANGE = 1 << 32
_INT_MIN = 1 << 31


def lenient_int(text: Column) -> Column:
    """The int a text spells (sign plus digits of any script, within 32 bits), else 0."""
    value = F.translate(text, NON_ASCII_DIGITS, ASCII_DIGITS).try_cast("int")
    return F.when(text.rlike(STRICT_INT_TEXT), F.coalesce(value, F.lit(0))).otherwise(F.lit(0))


def wrapping_int_add(a: Column, b: Column) -> Column:
    """``a + b`` as a 32-bit int that wraps around on overflow, like JVM int arithmetic."""
    wide = a.cast("long") + b.cast("long")
    return (F.pmod(wide + F.lit(_INT_MIN), F.lit(_INT_RANGE)) - F.lit(_INT_MIN)).cast("int")


def int_to_wire_bytes(value: Column) -> Column:
    """Four big-endian two's-complement bytes of an int (``-2`` is ``FF FF FF FE``)."""
    return F.unhex(F.substring(F.lpad(F.hex(value.cast("long")), 16, "0"), 9, 8))


def wire_bytes_to_int(raw: Column) -> Column:
    """Inverse of :func:`int_to_wire_bytes`."""
    unsigned = F.conv(F.hex(raw), 16, 10).cast("long")
    return F.when(unsigned >= F.lit(_INT_MIN), unsigned - F.lit(_INT_RANGE)).otherwise(unsigned).cast("int")
