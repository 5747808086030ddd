"""Structured Streaming versions of the jobs.

Building blocks that carry state across micro-batches:

- ``per_key`` runs a rule of the user's own over each key's records, with state in Spark's
  checkpointed state store.
- ``timers`` emits state again by the clock, without new records.
- ``joined`` joins two topics within a bound of event time and emits unmatched records at once.
- ``running_totals`` scans a micro-batch in spans of arrival order, so that a hot key spreads
  over tasks, and goes on from the totals in a keyed table.
- Jobs whose state is a table commit each micro-batch's changes to a keyed table. A batch that
  is replayed changes nothing, and readers see whole commits only.

Each job function starts the query, runs it until the available input is processed
(``availableNow``), and returns the resulting table as a batch DataFrame.
"""
