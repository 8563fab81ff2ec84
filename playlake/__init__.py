"""playlake: Spark jobs that turn a music service's raw activity log and song
catalogue, and a set of coded arrival records, into star-schema tables,
query-first lookup tables, data-quality reports and analytical summaries.

Every job is a plain function over DataFrames; Spark plans and runs it.
"""
