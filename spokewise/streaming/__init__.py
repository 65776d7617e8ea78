"""Structured Streaming jobs that update their results incrementally.

Each ``maintain_`` function takes streaming DataFrames from any source and returns a writer that
can be started with any trigger. A companion job taking ``(spark, data_dir)`` replays the stored
tables through that writer and returns the final result.

Arbitrarily late data is accepted, so none of these streams uses a watermark.
"""
