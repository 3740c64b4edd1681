"""Batch jobs and reports, composed from the functions, operators and sources.

Functions that take ``(spark, data_dir)`` run a job end to end on the input tables in that
directory. The other functions take DataFrames or paths and are meant for production jobs.
"""
