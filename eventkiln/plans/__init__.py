"""Ready-made jobs over the raw event tables.

Every job is a function ``(spark, base_dir, **params) -> DataFrame`` that reads
its inputs from ``base_dir`` (one Parquet file or folder per table) and returns
the result without collecting it.
"""
