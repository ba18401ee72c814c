"""The jobs. Each takes a session and a data folder, and returns a DataFrame.

Jobs that store something also take ``work_dir``, the root of their workspace. Beside a module,
``MODULE_sql`` states in DuckDB SQL what its jobs return; the tests compare the two.
"""
