"""tickwise: exchange-trade analytics on Spark.

Raw JSON trade frames from a message topic are parsed into typed trades,
aggregated into exact volume-weighted average prices (VWAP) over sliding
event-time windows, published as keyed JSON results and kept in a
day-partitioned history table. The same DataFrame functions serve batch
replays and Structured Streaming jobs.
"""

__version__ = "0.1.0"
