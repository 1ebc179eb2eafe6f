"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Rows can arrive months late and must never be dropped, so no watermark could safely evict state. The jobs therefore do
not use Spark's state store. Each micro-batch is aggregated and merged into a :mod:`~tillcast.sources.versioned` table,
writing only the affected months or keys. The batch ID is used as the load ID, so a batch replayed after a restart is
applied exactly once.

Each job takes a dedicated ``output_dir`` for its tables and its ``checkpoint``, and returns the started query.
"""
