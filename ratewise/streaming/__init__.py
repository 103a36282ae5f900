"""Structured Streaming drivers of the batch jobs.

Each stream reads landed files with a declared schema and processes every
micro-batch with ``foreachBatch``.  A batch first lands its rows in an
append-only table keyed by batch id (a replayed batch finds its id and adds
nothing), then recomputes only what the batch can change.  Progress lives in
the stream checkpoint; the tables live in a :class:`TableStore`, whose
commits are atomic, so a stop at any point and a restart give the same
final state.
"""
