"""Runnable jobs: each function takes a Spark session and the folder of a
delivery's raw tables and returns its result as a DataFrame."""
