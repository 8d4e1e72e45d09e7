"""Structured Streaming jobs that incrementally update warehouse tables.

Each ``*_job`` function returns a ``StreamJob``. Its result matches the batch computation over the same rows,
regardless of late or duplicate rows, micro-batch boundaries and restarts.
Pass the catalog and customers through ``feeds.make_refreshing_lookup`` so that each batch uses their latest version.
"""
