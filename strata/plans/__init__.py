"""Jobs as a data team runs them: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Jobs that write tables put them in a fresh
folder below the shared ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
