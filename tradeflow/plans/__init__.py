"""Named reports and jobs over the trading tables.

Every public function takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame.
Where a report's answer can be stated in SQL, the SQL sits beside it as an upper-case constant; the
tests run that SQL in DuckDB over the same tables and compare.
"""
