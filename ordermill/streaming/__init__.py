"""Structured Streaming versions of the lake's jobs.

Results are independent of arrival order, micro-batch size and restarts. Late data is always
accepted, so there are no watermarks, and unbounded state is stored in tables.
"""
