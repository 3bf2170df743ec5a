"""Table operators: each takes a DataFrame and returns a DataFrame, so they chain with
``DataFrame.transform``. None of them collects rows to the driver."""
