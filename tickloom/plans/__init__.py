"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the input tables. For market data it may also be a lake, a compacted store or the loader's output.
``scope`` restricts a job to specific venues, symbols or days. Jobs write any files under ``output``, which defaults to
a new directory inside ``spark.checkpoint.dir``. Jobs that maintain tables resume when rerun with the same ``output``.
No job modifies ``data_dir``.
"""
