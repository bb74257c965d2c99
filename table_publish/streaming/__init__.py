"""Continuous exports with Structured Streaming.

Each function returns a `DataStreamWriter`; the caller sets the trigger and starts the query. Every
micro-batch loads the target, so use `run_available_now` or an interval of minutes, not seconds.
"""
