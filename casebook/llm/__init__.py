"""Training-data operators over text corpora, pages and embeddings.

Each module holds one operator with its own general interface, and the
job ``(spark, folder)`` that applies it to a whole table.
"""
