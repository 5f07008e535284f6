"""Read-only queries.

Each module defines reusable DataFrame transformations, followed by reports that take a
SparkSession and the table directory. The `_sql` modules contain equivalent DuckDB queries, which
the tests use as reference implementations.
"""
