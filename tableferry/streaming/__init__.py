"""Structured Streaming: incremental file ingestion and live monitoring.

Each entry point starts and returns a streaming query. ``trigger`` takes the arguments of Spark's
``DataStreamWriter.trigger``, such as ``{"availableNow": True}`` to process the backlog and stop.
Restarting with the same directory resumes from the checkpoint without producing duplicates.
"""
