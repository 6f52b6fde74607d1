"""tradewire: market-trade ingestion and analytics on Apache Spark.

Feed frames are flattened into keyed topic records, the topic is streamed into an
append-only table of five text columns, and the table is served to SQL and to
dashboard queries (typed views, summaries, bars, quality reports) that run the
same way over batch and streaming DataFrames.
"""

__version__ = "0.1.0"
