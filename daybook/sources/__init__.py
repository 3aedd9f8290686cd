"""Readers and writers for the lake's tables on any Spark-supported file system."""
