"""rillflow: batch and streaming analytics for commerce and web-event data on Spark.

The package turns keyed message topics, CSV product feeds, customer exports and
access-log files into typed tables, and computes revenue by location, word
counts, product rankings and visitor/session statistics. Every transform is a
plain ``DataFrame -> DataFrame`` function built from Spark's own expressions, so
the same code serves batch tables and Structured Streaming queries.
"""

__version__ = "0.1.0"
