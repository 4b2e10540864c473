"""eventkiln: event-analytics operators and jobs on Spark DataFrames.

Raw log lines, JSON messages and change envelopes are parsed into typed tables
(with a rejects table for malformed input), then windowed, ranked, joined and
scanned in arrival order with Spark SQL built-ins.  Every job is a function of
DataFrames, so the same code serves batch runs and, where Spark allows it,
Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
