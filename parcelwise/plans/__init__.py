"""Named jobs over a folder of tables.

Each job is a function ``job(spark, base_dir, **params) -> DataFrame`` that
reads the tables it needs from ``base_dir``. Where a job's result can be
stated in plain SQL, the SQL sits beside it as a module constant ending in
``_SQL``; it reads the same tables, registered as views under their names.
"""
