"""Strict JSON decoding and compact encoding of topic values, as built-in expressions.

A value decodes only when it is a single JSON object whose keys all belong to the
declared field list and whose field values have the declared JSON types (or are JSON
null, or missing). A NULL value or the JSON literal ``null`` is a tombstone. Anything
else -- truncated text, invalid UTF-8, unknown fields, wrong types, numbers beyond a float
field's range, text after the value -- is rejected
rather than silently turned into a row of NULLs.

Parsing uses Spark's variant type, so the work stays inside the JVM and whole-stage
code generation; there is no Python in the path.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JsonField:
    """One declared field: its JSON name, output column, JSON kind and Spark type."""

    json_name: str
    column: str
    kind: str  # "string", "number" or "integer"
    spark_type: str


# The fields of a rating value.
RATING_FIELDS = (
    JsonField("fromEmail", "from_email", "string", "string"),
    JsonField("toEmail", "to_email", "string", "string"),
    JsonField("score", "score", "number", "float"),
)

# The fields of a contributor value.
CONTRIBUTOR_FIELDS = (
    JsonField("email", "email", "string", "string"),
    JsonField("ranking", "ranking", "number", "float"),
    JsonField("lastUpdatedTime", "last_updated_time", "integer", "bigint"),
)

# A rating as it appears inside published lists and the ratings table.
RATING_TYPE = "struct<fromEmail:string,toEmail:string,score:float>"

# Patterns of the type names (schema_of_variant) that each JSON kind accepts, besides VOID (null).
# Parsed decimals have at most 38 digits, so they fit a float. Numbers beyond them are doubles.
_INTEGER_TYPES = r"TINYINT|SMALLINT|INT|BIGINT"
_KIND_TYPES = {
    "string": "STRING",
    "integer": _INTEGER_TYPES,
    "number": rf"{_INTEGER_TYPES}|DECIMAL\(\d+,\d+\)",
}
_WIDE_TYPES = _KIND_TYPES | {"number": f"{_KIND_TYPES['number']}|FLOAT|DOUBLE"}

# A value is parsed as a member of an object that this mark ends: text after the value then breaks
# the object, adds a member to it or cuts off the mark.
_END = "#end"
_FLOAT_MAX = 3.4028234663852886e38


def _shape(of_value: str) -> str:
    """Type name of the parsed object when its value has the type ``of_value``."""
    return f"OBJECT<`{_END}`: BIGINT, record: {of_value}>"


def _shape_of_fields(fields: tuple[JsonField, ...], types: Mapping[str, str]) -> str:
    """Pattern of that name when the value has no members but ``fields``, of the ``types`` of their kinds."""
    members = "|".join(f"{f.json_name}: (VOID|{types[f.kind]})" for f in fields)
    return f"^{_shape(f'OBJECT<(({members})(, )?)*>')}$"


def decode_json_record(
    df: DataFrame,
    fields: tuple[JsonField, ...],
    *,
    value: str = "value",
    record_status: str = "record",
) -> DataFrame:
    """Add ``status`` (``record_status``, ``tombstone`` or ``rejected``), one typed column
    per field (NULL unless decoded) and ``raw`` (the value, for rejected rows only).

    A filter on ``status`` repeats its expression, parsing included, wherever it is named. So the
    parsed value's type name is matched as a whole instead of testing every field."""
    text = F.col(value).cast("string")
    whole = F.concat(F.lit('{"record":'), text, F.lit(f',"{_END}":0}}'))
    parsed = df.withColumn("__json", F.when(F.is_valid_utf8(text), F.try_parse_json(whole)))
    v, shape = F.col("__json"), F.schema_of_variant("__json")
    wide = shape.rlike(_shape_of_fields(fields, _WIDE_TYPES))
    for f in fields:
        if f.spark_type == "float":
            size = F.abs(F.try_variant_get(v, f"$.record.{f.json_name}", "double"))
            wide = wide & F.coalesce(size <= _FLOAT_MAX, F.lit(True))
    status = (
        F.when(shape.rlike(_shape_of_fields(fields, _KIND_TYPES)) | wide, F.lit(record_status))
        .when(F.col(value).isNull() | (shape == _shape("VOID")), F.lit("tombstone"))
        .otherwise(F.lit("rejected"))
    )
    staged = parsed.withColumn("status", status)
    is_record = F.col("status") == record_status
    typed = [
        F.when(is_record, F.try_variant_get(v, f"$.record.{f.json_name}", f.spark_type)).alias(f.column)
        for f in fields
    ]
    raw = F.when(F.col("status") == "rejected", F.col(value)).alias("raw")
    keep = [c for c in df.columns]
    return staged.select(*keep, "status", *typed, raw)


def encode_rating(from_email: Column, to_email: Column, score: Column) -> Column:
    """Compact JSON of a rating with fields in declared order and NULL fields left out.

    ``to_json`` omits NULL fields and writes a float with the JVM's shortest
    round-trip form (``4.0``, ``0.1``, ``2.25``).
    """
    return F.to_json(
        F.struct(from_email.alias("fromEmail"), to_email.alias("toEmail"), score.alias("score"))
    )


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)
