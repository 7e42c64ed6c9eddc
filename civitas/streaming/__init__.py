"""Structured Streaming versions of the access-log jobs.

Each job reads the log table as a stream of arriving files, keeps its
progress in a checkpoint folder (offsets, commits and operator state), and
writes through an exactly-once sink, so it can be stopped and restarted at
any point without losing or repeating rows.
"""
