"""End-to-end jobs: each reads a folder of landed tables and returns a DataFrame.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
Parquet folder or file per table (``posts.parquet``, ``word_lists.parquet``
and so on); further parameters have the defaults of the saved pipeline.
"""
