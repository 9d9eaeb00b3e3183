"""Jobs: bronze ingestion, silver conformance, gold reports and audits.

Every public job takes ``(spark, base_dir)`` where ``base_dir`` holds the raw feed
tables as ``<name>.parquet``, and returns a DataFrame.
"""
