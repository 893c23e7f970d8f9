"""Streaming file ingestion.

Rows may be duplicated, corrected or arbitrarily late, so no watermark can safely expire a key.
Per-key state is therefore kept in Parquet tables rather than in Spark's state store, and every
micro-batch write is idempotent.
"""
