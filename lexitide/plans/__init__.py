"""Batch jobs. Each takes a session and a source folder and returns a DataFrame.

Beside the jobs of each package, ``sql.py`` states what they return in plain DuckDB SQL, and the
tests compare the two.
"""
