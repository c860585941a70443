"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: quality rules, near-duplicate and repeated
passage removal, URL filters, page extraction, classification, sharding,
secret scans, benchmark decontamination and tokenization. Operators take and
return DataFrames; the functions that take ``(spark, tables_dir)`` apply them
to whole tables.
"""
