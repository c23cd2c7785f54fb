"""Building blocks of a training-data pipeline: one module per operation.

Each module works on plain DataFrames and takes column names as arguments.
``keelson.llm.jobs`` holds the runnable jobs ``job(spark, data_dir)``.
"""
