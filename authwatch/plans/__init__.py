"""Named jobs: each reads the tables it needs from a table folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
dashboard's or detector's defaults. Time ranges default to the whole table.
"""
