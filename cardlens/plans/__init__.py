"""Named card queries: each takes (spark, folder) and returns a DataFrame.

`folder` holds the input tables as `<table>.parquet`.  Each module keeps, next
to its queries, DuckDB SQL stating the same result over the same tables; the
tests compare the two.
"""
