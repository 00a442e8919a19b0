"""Built-in queries: functions of ``(spark, folder)`` that read a folder of Parquet input tables.

Queries that write artifacts, such as a quarantine or a model, also accept an ``output`` folder.
It defaults to a scratch folder that lasts until the application ends.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant provides a DuckDB reference
implementation over views named after the tables. The SQL favours readability over scalability,
shares no logic with the Spark version, and provides the expected results for the tests.
"""
