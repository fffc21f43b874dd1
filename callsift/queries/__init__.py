"""Ready-made queries: functions of a session and a folder of input tables that return a DataFrame.

A query that runs a job writes the job's tables to a scratch warehouse, which lasts as long as the
application. To keep them, call the job in ``callsift.plans`` with a warehouse of your own.

The ``*_sql`` modules state the same results in DuckDB's SQL, and the tests compare the two.
"""
