"""Training-data operators: sharding, deduplication, mixing, filtering and scoring of documents.

Each module holds one operator with its general interface and, below it, the
job ``(spark, folder)`` that applies it to a folder of input tables.
"""
