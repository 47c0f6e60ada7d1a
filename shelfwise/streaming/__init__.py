"""Continuous versions of the feed jobs on Structured Streaming.

Each job reads its input folder as a file stream, keeps its progress in a
checkpoint folder and writes through an exactly-once sink (the Parquet file
sink, or ``foreachBatch`` writes that replace what the same batch id wrote
before), so a stopped job restarts where it left off without losing or
repeating a row.
"""
