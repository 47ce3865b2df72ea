"""The batch jobs.

A job takes a session and the folder of the source tables, and returns a DataFrame. One that
stores something also takes an output folder. The ``*_sql`` module beside a job states its result
in DuckDB SQL, which the tests compare it with.
"""
