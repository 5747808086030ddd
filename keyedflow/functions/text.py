"""Text expressions.

The word tokenizer reproduces the classic JVM recipe ``value.toLowerCase.split("\\W+")``:
lower-case, drop one trailing run of separators, split on separator runs. Only ASCII
letters, digits and ``_`` are word characters, so ``café`` yields ``caf``. Java's split
drops trailing empty tokens but keeps a leading one, and an empty input yields one empty
token; Spark's ``split`` keeps trailing empties, hence the explicit strip first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII non-word characters (Java regex \W is ASCII-only by default).
SEPARATOR_RUN = r"\W+"
# The run is only tried from its start and never given back, so a long one costs one pass.
TRAILING_SEPARATORS = r"(?<!\W)\W++\z"


def tokens(value: Column) -> Column:
    """Word tokens of a text column as ``array<string>``; NULL for a NULL value."""
    stripped = F.regexp_replace(F.lower(value), TRAILING_SEPARATORS, "")
    return (
        F.when(value.isNull(), F.lit(None).cast("array<string>"))
        .when((F.length(stripped) == 0) & (F.length(value) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_RUN, -1))
    )


def utf16_length(value: Column) -> Column:
    """Length in UTF-16 code units, as the JVM's ``String.length`` counts it (astral = 2)."""
    return (F.octet_length(F.encode(value, "UTF-16BE")) / 2).cast("int")


def saw_value_line(value: Column) -> Column:
    """The per-record audit line ``Saw input value line '<v>'``; a NULL value prints ``null``."""
    return F.format_string("Saw input value line '%s'", value.cast("string"))
