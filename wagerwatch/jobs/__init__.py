"""Entry points of the form (spark, tables_dir, **options) -> DataFrame.

`tables_dir` holds the input tables as <name>.parquet.  Period reports take an
as-of local date (argument, else the session setting, else the library default);
they never read the clock.
"""
