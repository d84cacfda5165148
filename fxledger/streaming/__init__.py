"""Structured Streaming versions of the landing and pricing jobs.

Landed lines (or store rows) arrive as a file stream; each micro-batch is
merged into versioned tables of a `TableStore`.  A batch's commit carries
the streaming query's id and the batch id, so a batch replayed after a
restart is recognised and not applied twice; the streaming checkpoint keeps
the source offsets and aggregation state.
"""
