"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped, so no job uses a watermark. Each micro-batch is committed as one version
of a `VersionedTable`, numbered by its batch id. A batch replayed after a restart is skipped if its
version already exists, which gives every job exactly-once semantics.
"""
