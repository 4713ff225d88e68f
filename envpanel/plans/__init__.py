"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` that reads the raw tables
in ``data_dir``, runs the operators, writes what it must write below the shared checkpoint
folder and returns its result as a DataFrame."""
