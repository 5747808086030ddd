"""Column expressions shared by the operators: text, numbers and JSON."""

from keyedflow.functions.text import tokens, utf16_length, saw_value_line
from keyedflow.functions.numbers import (
    lenient_int,
    wrapping_int_add,
    int_to_wire_bytes,
    wire_bytes_to_int,
)
from keyedflow.functions.json import (
    RATING_FIELDS,
    CONTRIBUTOR_FIELDS,
    RATING_TYPE,
    decode_json_record,
    encode_rating,
    epoch_millis,
)

__all__ = [
    "tokens",
    "utf16_length",
    "saw_value_line",
    "lenient_int",
    "wrapping_int_add",
    "int_to_wire_bytes",
    "wire_bytes_to_int",
    "RATING_FIELDS",
    "CONTRIBUTOR_FIELDS",
    "RATING_TYPE",
    "decode_json_record",
    "encode_rating",
    "epoch_millis",
]
