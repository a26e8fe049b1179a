"""Structured Streaming jobs: delivery ingest, current-table upkeep, request scoring.

Each job reads a file stream, processes every micro-batch with the same code
as its batch counterpart inside ``foreachBatch``, and writes the batch's
output to a partition named by the batch id with overwrite.  The stream's
checkpoint replays an unfinished batch with the same files and the same id,
so a restart rewrites that partition instead of appending twice: every row
lands exactly once.
"""
