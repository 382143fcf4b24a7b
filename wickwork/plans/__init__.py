"""Predefined queries with production settings. Each takes a Spark session and a folder with the five input tables.

Queries that run a job write its tables to a new folder under ``spark.checkpoint.dir`` and read the result back.
To retain these tables, run the job directly or from the command line with your own output folders.
"""

from datetime import date

# Default run date for the jobs that the queries execute.
TODAY = date(2026, 1, 2)
