"""Helpers for handling data skew in operations that would otherwise process all rows for a key in one task.

A single sensor, site, topic or file may account for a third of all rows. These helpers split hot keys into
bounded chunks, process the chunks in parallel and combine them through small summaries to give exact results.
"""
