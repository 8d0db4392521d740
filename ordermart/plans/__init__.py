"""Jobs of the warehouse: extract cleaning, staging load, star schema, reports and checks.

Each module offers DataFrame-to-DataFrame functions and, for running against a
folder of input tables, ``*_job(spark, tables_dir, ...)`` functions that read the
tables and return the result DataFrame.
"""
