"""Runnable jobs: each function takes a session and the folder holding the input tables.

Reference SQL (DuckDB dialect, over views named after the tables) sits beside a job wherever
the result can be stated in SQL; the tests compare the two.
"""
