"""Predefined pipelines that run on a dataset directory.

Every public function here takes `(spark, data_dir)` and returns a DataFrame. Plans that write data
create a fresh lake under `spark.checkpoint.dir` and read their results back from it, so a dataset
can be tested without touching a production lake.

Each module has a companion `_sql` module with equivalent DuckDB queries for the tests.
"""
