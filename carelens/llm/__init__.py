"""Text-corpus operators: cleaning, deduplicating, scoring and mixing training documents.

Each module holds one operator over DataFrames and one job with the signature
``(spark, tables_dir)`` that applies it to a whole table.  ``words`` holds the
shared array code that turns Arrow text batches into word positions and hashes.
"""
