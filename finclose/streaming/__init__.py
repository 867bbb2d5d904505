"""Structured Streaming jobs that incrementally update persisted results as files arrive.

Each run processes all files that arrived since the last run with the same ``output_dir`` and returns the
persisted result. Postings can arrive months late and must not be dropped, so no watermarks are used. Spark's state
store therefore holds only small state bounded by master data and the calendar. State that grows with the journal,
such as previously seen documents, is kept in persisted tables.
"""
