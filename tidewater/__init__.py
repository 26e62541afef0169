"""tidewater: batch and streaming ETL operators for a retail data lake, built on PySpark.

The package turns a notebook-style lake-to-warehouse flow into reusable DataFrame
operators: sources and sinks at the edges, Column expressions in ``functions``,
DataFrame transforms in ``operators``, and the end-to-end jobs in ``plans`` and
``streaming``. Every operator is a lazy Spark plan; nothing collects rows to the
driver except small scalars that steer an iteration.
"""

__version__ = "0.1.0"
