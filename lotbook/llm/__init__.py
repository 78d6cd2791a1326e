"""Operators that turn a raw text corpus into training data: filtering, deduplication, scanning and packing.

Each operator takes a caller-supplied DataFrame with ``doc_id`` and ``text`` columns. The corresponding job,
``run_NAME(spark, data_dir)``, applies it to a data directory. The rest of the library does not depend on this package.
"""
