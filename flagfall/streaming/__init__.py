"""Structured Streaming jobs that update tables incrementally as files arrive.

Trips can arrive months late and must not be dropped, so no job sets a watermark. Spark's state
store holds only state that scales with hours or cabs; per-trip state is kept in the output tables.
A job's checkpoint folder and its tables must be retained or deleted together.
"""
