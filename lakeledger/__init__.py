"""lakeledger: an incremental bank warehouse on stock Apache Spark and Parquet.

Landing CSV feeds are ingested into raw text tables, cleaned, deduplicated
and upserted into a fact and four dimensions, joined into a wide reporting
table, laid out for data skipping and served through per-user row filters
and column masks. Every step is a DataFrame or Structured Streaming job.
"""

__version__ = "0.1.0"
