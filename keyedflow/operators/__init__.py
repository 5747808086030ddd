"""DataFrame operators for keyed streams and tables."""

from keyedflow.operators.running import DEFAULT_SPAN, keyed_scan, stream_time
from keyedflow.operators.folds import Fold, bounded_below, fold_scan
from keyedflow.operators.sessions import sessions
from keyedflow.operators.joins import join_pairs, windowed_join
from keyedflow.operators.windows import DAY_MS, window_counts, late_records, drop_late
from keyedflow.operators.stateless import (
    split_by,
    branch,
    map_records,
    map_values,
    flat_map,
    flat_map_values,
    select_key,
    peek,
)
from keyedflow.operators.stateful import rank_by_state

__all__ = [
    "DEFAULT_SPAN",
    "keyed_scan",
    "stream_time",
    "Fold",
    "bounded_below",
    "fold_scan",
    "sessions",
    "join_pairs",
    "windowed_join",
    "DAY_MS",
    "window_counts",
    "late_records",
    "drop_late",
    "split_by",
    "branch",
    "map_records",
    "map_values",
    "flat_map",
    "flat_map_values",
    "select_key",
    "peek",
    "rank_by_state",
]
