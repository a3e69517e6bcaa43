"""Reports and audits.

Each is available as a DataFrame transformation, which also works on stored warehouse tables, and as
a job ``(spark, source_dir)`` that builds the input DataFrames from a source directory.
"""
