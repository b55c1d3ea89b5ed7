"""marquee: a Spark-native star-schema engine for a ranked film chart.

Tolerant CSV ingestion, cleaning, keep-best deduplication, rule-based
bucketing, lookup dimensions with dense keys, many-to-many bridges, fact
measures, data tests and analytical queries, all written with built-in Spark
DataFrame operations.
"""
