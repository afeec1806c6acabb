"""Named queries: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder that holds the input tables as ``<table>.parquet``.
Where a query's result can be stated in plain SQL, the SQL sits beside it as a
module constant named for what it computes; the tests compare the two.
"""
