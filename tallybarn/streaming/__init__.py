"""Structured Streaming jobs that update tables incrementally from incoming files.

Each job processes all new files, then stops and returns its table, so it can run on any schedule.
Checkpoints are stored under ``<output_dir>/progress``. An interrupted micro-batch is replayed, and
all updates are idempotent. No job uses a watermark, because accounting must include late data
regardless of the delay. ``files_per_batch`` limits the size of a micro-batch.
"""
