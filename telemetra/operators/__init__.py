"""DataFrame-to-DataFrame operators of the pipeline.

Each operator takes and returns DataFrames and reads no files itself, so
the same code serves batch jobs, streaming queries and tests.
"""
