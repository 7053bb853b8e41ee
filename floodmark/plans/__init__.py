"""Predefined queries over a directory of input tables: `query(spark, data_dir) -> DataFrame`.

Queries that save tables or models also take a `warehouse_dir`. In an existing warehouse they
overwrite or resume their own output and reuse existing upstream stages; missing stages are built
first. Without `warehouse_dir`, they use a new directory under `spark.checkpoint.dir`.
"""
