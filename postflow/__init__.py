"""postflow: ingest, parse, filter, store and analyse social-media posts with Spark.

Raw JSON posts arrive on a message topic (Kafka) or as JSON-lines landing files.
Every job here is a DataFrame pipeline built from Spark's built-in column
functions, so the same transformation serves a batch over the retained topic
and a Structured Streaming query over new records.
"""
