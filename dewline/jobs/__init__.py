"""Batch jobs that write or maintain stored tables and feeds. Each is safe to rerun."""
