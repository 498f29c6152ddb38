"""Predefined queries. Each takes ``(spark, folder)``, where the folder contains the input tables.

Queries that write output use a new folder under ``spark.checkpoint.dir``. To configure the output
folder, models or parameters, call the job in ``clausemill.plans`` or
``clausemill.streaming`` directly. Each ``*_sql`` module provides DuckDB reference SQL for the
corresponding query module, which the tests use to compute expected results.
"""
