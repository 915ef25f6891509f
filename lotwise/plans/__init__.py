"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

A query that wraps a batch or streaming job writes to a new directory under `spark.checkpoint.dir` and returns
the stored output. To retain the output, call the job in `lotwise.jobs` or `lotwise.streaming` instead.

The `*_sql` modules define equivalent queries in plain DuckDB SQL; the tests compare the results.
"""

from datetime import date

# Default query parameters.
RUN_DATE = date(2024, 6, 29)
PERIOD_START = date(2024, 5, 1)
PERIOD_END = date(2024, 5, 31)
SENDER = "relatorios@carteira.example"
