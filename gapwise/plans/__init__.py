"""Complete jobs: each reads a folder of input tables and runs one analysis end to end.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``. Jobs that store results
(scenario CSV, raw tables, models) write them under ``gapwise.config.dataset_folder``.
"""
