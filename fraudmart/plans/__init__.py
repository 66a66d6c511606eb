"""Predefined jobs that read an input directory. Each takes ``(spark, input_dir)`` and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job's result is also defined by a reference query of the same name in ``sql/``.
"""
