"""Running (per-record) aggregates that survive hot keys.

A stream job emits an aggregate after every record. In batch that is a window
function over each key ordered by arrival, but a plain ``Window.partitionBy(key)``
sends a whole key to one task, and one key may hold a third of a topic. Here every
key is cut into ranges of ``log_offset`` ("spans"):

1. a window per (key, span) numbers the rows and runs the sums inside the span;
2. a small per-(key, span) summary, pre-aggregated map-side, gives each span's
   totals, first row and last row;
3. a window over that summary per key adds the totals of all earlier spans;
4. a join on (key, span) attaches the prefix to every row that has earlier spans.

The only shuffle of full rows is the one on (key, span); the per-key shuffle moves one
row per span. The span width bounds the rows of one key that meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an arrival-order span, in log offsets.
DEFAULT_SPAN = 1 << 20

_SPAN = "__span"


def _span(order_col: str, span: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(span)).cast("long")


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    count: str | None = None,
    sums: Mapping[str, str] | None = None,
    first: Sequence[str] = (),
    previous: Sequence[str] = (),
    wanted: Column | None = None,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add running aggregates per key in ``order`` (whose first column is the long
    arrival offset).

    - ``count``: name of a column holding the 1-based position of the row in its key.
    - ``sums``: ``{output: input}`` running sums, including the row itself.
    - ``first``: columns copied from the key's first row, as ``first_<name>``.
    - ``previous``: columns of the key's previous row, as ``prev_<name>``, with
      ``has_prev`` telling whether there is a previous row.
    - ``wanted``: a condition for the rows to return; the others only count towards them.

    Rows whose key or arrival offset is NULL are left out.
    """
    sums = dict(sums or {})
    keys = list(keys)
    order = list(order)
    d = df.withColumn(_SPAN, _span(order[0], span))
    for c in [*keys, _SPAN]:
        d = d.where(F.col(c).isNotNull())
    w = Window.partitionBy(*keys, _SPAN).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = [F.row_number().over(w).alias("__rn")]
    if first:
        local.append(F.first(F.struct(*first)).over(upto).alias("__lf"))
    for out, src in sums.items():
        local.append(F.sum(src).over(upto).alias(f"__s_{out}"))
    if previous:
        local.append(F.lag(F.struct(*previous)).over(w).alias("__lag"))
    wanted = F.lit(True) if wanted is None else wanted
    x = d.select("*", *local).where(wanted)

    # The per-span summary is aggregated from the input itself (map-side partial
    # aggregation), so only one shuffle moves full rows.
    position = F.struct(*[F.col(c) for c in order])
    summary_aggs = [F.count(F.lit(1)).alias("__n"), F.max(wanted).alias("__wanted")]
    for out, src in sums.items():
        summary_aggs.append(F.sum(src).alias(f"__bs_{out}"))
    if first:
        summary_aggs.append(F.min_by(F.struct(*first), position).alias("__bf"))
    if previous:
        summary_aggs.append(F.max_by(F.struct(*previous), position).alias("__bl"))
    summary = d.groupBy(*keys, _SPAN).agg(*summary_aggs)

    pw = Window.partitionBy(*keys).orderBy(_SPAN)
    before = pw.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = [F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n0")]
    for out in sums:
        prefix_cols.append(F.sum(f"__bs_{out}").over(before).alias(f"__s0_{out}"))
    if first:
        prefix_cols.append(
            F.first("__bf").over(pw.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__kf")
        )
    if previous:
        prefix_cols.append(F.lag("__bl").over(pw).alias("__pl"))
    # A key's first span has nothing before it. Most keys have no other, so they send no prefix.
    prefix = summary.select(*keys, _SPAN, "__wanted", *prefix_cols).where("__n0 > 0 and __wanted").drop("__wanted")

    j = x.join(prefix, [*keys, _SPAN], "left")
    out_cols = [F.col(c) for c in df.columns]
    if count:
        out_cols.append((F.col("__rn") + F.coalesce("__n0", F.lit(0))).cast("long").alias(count))
    for out in sums:
        out_cols.append(
            F.when(F.col(f"__s0_{out}").isNull(), F.col(f"__s_{out}"))
            .otherwise(F.col(f"__s_{out}") + F.col(f"__s0_{out}"))
            .alias(out)
        )
    for c in first:
        out_cols.append(F.coalesce("__kf", "__lf").getField(c).alias(f"first_{c}"))
    if previous:
        prev = F.coalesce(F.col("__lag"), F.col("__pl"))
        out_cols.append(prev.isNotNull().alias("has_prev"))
        for c in previous:
            out_cols.append(prev.getField(c).alias(f"prev_{c}"))
    return j.select(*out_cols)


def stream_time(
    df: DataFrame,
    *,
    ts: str = "ts",
    order: str = "log_offset",
    inclusive: bool = True,
    out: str = "stream_time",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add a topic's stream time at each record: the highest ``ts`` among records that
    arrived before it (and the record itself when ``inclusive``). NULL for the first
    record when not inclusive.

    A global running maximum, computed per arrival span plus a prefix over spans, so
    no task sees more than one span of the topic.
    """
    d = df.withColumn(_SPAN, _span(order, span))
    per_span = d.groupBy(_SPAN).agg(F.max(ts).alias("__span_max"))
    # One row per span: a single ordered window over the summary is small.
    earlier = Window.orderBy(_SPAN).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_span.select(_SPAN, F.max("__span_max").over(earlier).alias("__before"))
    w = Window.partitionBy(_SPAN).orderBy(order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    j = d.join(prefix, _SPAN, "inner")
    within = F.max(ts).over(frame)
    return j.select(*[F.col(c) for c in df.columns], F.greatest(within, F.col("__before")).alias(out))
