"""Operators that prepare training text: deduplication, filtering, scoring, search and packing.

Every operator takes and returns DataFrames.  Text is handled as UTF-8 bytes in Arrow
batches; intermediate tables go to the shared folder named by ``spark.checkpoint.dir``.
"""
