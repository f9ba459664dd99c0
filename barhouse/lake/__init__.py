"""The data lake: partitioned tables under ``raw/``, ``curated/`` and ``meta/``, plus ingestion state."""
