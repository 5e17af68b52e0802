"""Streaming jobs that incrementally update stored tables from incoming files.

Each job processes the available data and returns, or runs continuously if given a trigger
interval ``every``. No job sets a watermark, so late data is never dropped.
"""
