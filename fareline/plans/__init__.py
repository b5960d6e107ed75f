"""End-to-end jobs.  Each ``*_job(spark, tables_dir)`` reads the input tables from
``tables_dir`` and returns a DataFrame; jobs that store tables write below a fresh run
folder in the shared checkpoint folder and return what they read back."""
