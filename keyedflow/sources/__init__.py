"""Reading topic dumps and streams, and writing topics, tables and text outputs."""

from keyedflow.sources.topics import (
    TOPIC_SCHEMAS,
    table_path,
    read_topic,
    read_named,
    read_topic_stream,
    read_named_stream,
    distinct_records,
)
from keyedflow.sources.sinks import (
    write_outputs,
    write_text_lines,
    write_records,
    through,
    hash_bucket,
    write_keyed_table,
    append_batch,
)

__all__ = [
    "TOPIC_SCHEMAS",
    "table_path",
    "read_topic",
    "read_named",
    "read_topic_stream",
    "read_named_stream",
    "distinct_records",
    "write_outputs",
    "write_text_lines",
    "write_records",
    "through",
    "hash_bucket",
    "write_keyed_table",
    "append_batch",
]
