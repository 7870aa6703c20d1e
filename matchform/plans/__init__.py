"""End-to-end queries. Each takes a session and a folder of raw inputs, and returns a DataFrame.

Queries that need to write tables use a new scratch folder. To keep those tables, run the job from
``matchform.jobs`` or ``matchform.streaming`` with your own output folder.

Each module has a matching ``*_sql`` module with a reference implementation in plain DuckDB SQL,
which is not designed to scale. The tests compare the results of the two.
"""
