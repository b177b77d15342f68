"""ledgerline: transaction event analytics on Spark.

Decodes keyed JSON events from a message log, checks them against declarative quality
rules, routes rejects to a dead-letter output with a reason, adds risk scores and
US-dollar amounts, computes event-time window statistics, and writes partitioned
Parquet or log records. Every transform is a DataFrame -> DataFrame function that works
on batch tables and on Structured Streaming alike.
"""

__version__ = "0.1.0"
