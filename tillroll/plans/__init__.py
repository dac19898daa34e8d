"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write data also take `output`, their workspace directory. Most jobs have a `.sql` file of the
same name alongside them: a DuckDB reference query that the tests compare the result against.
"""
