"""Ready-made queries, each a function of a session and a folder of the standard Parquet tables.

A query that writes files takes an optional ``output`` folder. Given the same one again, it replaces its
export or resumes its work; given none, it uses a new folder under the session's checkpoint folder.
Each ``*_sql`` module states, in DuckDB SQL, what the queries of the module beside it return.
"""
