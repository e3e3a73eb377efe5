"""Structured Streaming jobs that incrementally update tables as grants are published.

Grant data can arrive years late, so no job uses a watermark. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
