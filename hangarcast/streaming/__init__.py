"""Structured Streaming entry points.

Each ``start_*`` function maintains a table in its output folder and returns the running query.
Restarting with the same folder resumes from the checkpoint. No query uses a watermark, because
rows may arrive weeks late and must still be processed.
"""
