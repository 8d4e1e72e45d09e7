"""Built-in reports and job runs, grouped by domain. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse or a directory of Parquet tables, and is never modified. Queries that write tables use a
temporary warehouse in the cluster's shared scratch directory, which exists for the lifetime of the application. To
persist the tables, run the job from ``tillwise.plans`` or ``tillwise.streaming`` instead.

Sales reports also accept the dashboard filters ``start``, ``end`` and ``regions``.

A ``.sql`` file next to a query contains the equivalent plain SQL; see ``tillwise.queries.statements``.
"""
