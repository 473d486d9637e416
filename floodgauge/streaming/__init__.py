"""Structured Streaming jobs.

A job's ``start`` function accepts any topic. The corresponding named query replays a recorded
topic through the same job and returns its output.
"""
