"""Structured Streaming jobs that process a raw table incrementally as its files arrive.

Each job reuses its batch logic and stores its checkpoint and tables together under ``out_dir``. No job sets a
watermark: late rows are never dropped, and results do not depend on arrival order, batch sizes or restarts.
By default a job processes all available data and returns its table; with a ``Pace`` interval it keeps running.
"""
