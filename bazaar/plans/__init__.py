"""Named jobs: each takes (spark, tables_dir) and returns a DataFrame.

A plan fixes the parameters of one report, listing or table change and
reads the tables it needs from ``tables_dir``.  Where a plan's result can be
stated in plain SQL, a ``*_SQL`` constant beside it holds that statement in
DuckDB's dialect over the same tables; the tests run both and compare.
"""
