"""Per-key state functions for ``applyInPandasWithState``.

Each function receives one key's rows of a micro-batch, sorts them into arrival order
(Spark does not order a group's rows), continues from the stored state, emits one row
per input row and stores the new state. A group only holds one micro-batch of one
key, so its size is bounded by the trigger's input limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def _rows(batches: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    pdf = pd.concat(list(batches), ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def contributor_step(key, batches, state) -> Iterator[pd.DataFrame]:
    """The ranking step: the first record of an email is stored as it is; each later one
    emits and stores the stored ranking plus one (32-bit float arithmetic, NULL stays
    NULL) with its own time as the update time."""
    pdf = _rows(batches, ["log_offset"])
    out_rank = np.empty(len(pdf), dtype=object)
    out_time = np.empty(len(pdf), dtype=object)
    if state.exists:
        rank, updated = state.get
        has = True
    else:
        rank, updated, has = None, None, False
    ts_ms = (pdf["ts"].astype("int64") // 1_000_000).to_numpy() if len(pdf) else np.array([], dtype=np.int64)
    for i in range(len(pdf)):
        if not has:
            r = pdf["ranking"].iat[i]
            rank = None if pd.isna(r) else np.float32(r)
            t = pdf["last_updated_time"].iat[i]
            updated = None if pd.isna(t) else int(t)
            has = True
        else:
            rank = None if rank is None else np.float32(np.float32(rank) + np.float32(1.0))
            updated = int(ts_ms[i])
        out_rank[i] = None if rank is None else float(rank)
        out_time[i] = updated
    state.update((None if rank is None else float(rank), updated))
    yield pd.DataFrame({
        "log_offset": pdf["log_offset"], "key": pdf["key"], "email": pdf["email"],
        "ranking": pd.array(out_rank, dtype="Float32"), "last_updated_time": pd.array(out_time, dtype="Int64"),
    })


def utf16_units(text: str) -> int:
    """Length in UTF-16 code units."""
    return len(text.encode("utf-16-le")) // 2


def region_moves(key, batches, state) -> Iterator[pd.DataFrame]:
    """Signed region deltas of one user: retract the stored region (step 0), then add the
    new one (step 1); a NULL region deletes the user."""
    pdf = _rows(batches, ["log_offset"])
    region = state.get[0] if state.exists else None
    user = key[0]
    size = utf16_units(user)
    rows = []
    for off, new in zip(pdf["log_offset"].tolist(), pdf["region"].tolist()):
        new = None if new is None or (isinstance(new, float) and np.isnan(new)) else new
        if region is not None:
            rows.append((off, 0, user, region, -size))
        if new is not None:
            rows.append((off, 1, user, new, size))
        region = new
    state.update((region,))
    out = pd.DataFrame(rows, columns=["log_offset", "step", "user", "region", "delta"])
    yield out.astype({"log_offset": "int64", "step": "int32", "delta": "int32"})
