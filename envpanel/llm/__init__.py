"""Text-corpus operators: scoring, filtering, deduplicating and tokenising documents on Spark.

Each module holds one operator with its own general interface and, at its end, the query that
applies it to the corpus tables in a folder. Nothing else in the library imports this package.
"""
