"""quarry: recommendation, place-matching and usage analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame built on Spark SQL,
MLlib and Structured Streaming. Layout:

- ``quarry.sources``: readers and writers at the edges (files, tables, topics).
- ``quarry.functions``: column expressions shared by the operators.
- ``quarry.operators``: the table jobs, one module per domain.
- ``quarry.streaming``: the same jobs fed by streams.
- ``quarry.plans``: runnable jobs that read a folder of raw tables and compose operators.
"""

__version__ = "0.1.0"
