"""The study and its reports, composed from operators.

Each module has operator-level functions (DataFrames in, DataFrame out) and,
at the bottom, job functions ``*_job(spark, folder)`` that read the input
tables from ``folder`` and return the report; those are the entry points a
scheduler or notebook calls.
"""
