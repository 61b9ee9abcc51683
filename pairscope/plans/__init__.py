"""Named queries over the standard tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any files it writes go to a new
subdirectory of the shared workspace. Queries that can be expressed in plain SQL have an adjacent
``*_SQL`` constant with a DuckDB reference implementation, which the tests compare against.
"""
