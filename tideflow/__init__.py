"""tideflow: event analytics on Spark DataFrames and Structured Streaming.

Rolling keyed aggregates, event-time windows with watermarks and lateness,
stateful alerts and timers, pattern matching over ordered rows, stream
reconciliation, changelog output, file and topic connectors, and
user-defined functions, all expressed as DataFrame operations.
"""

__version__ = "0.1.0"
