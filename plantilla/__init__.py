"""plantilla: a human-resources data warehouse built on Spark DataFrames.

The package turns extract logs of an HR operational database (offices,
departments, positions, employees, absences, reviews, courses and
enrollments) into a dimensional warehouse: a calendar dimension, three type 2
slowly changing dimensions and three incrementally loaded fact tables.  Around
that core it offers validation jobs, workforce analytics, repeatable synthetic
data generators and Structured Streaming variants of the loads.

Sub-packages:

* ``sources``   declared schemas and readers for the extract logs
* ``functions`` column expressions (dates, text normalisation)
* ``operators`` generic table operators (SCD2, fact loads, keys, intervals,
                hierarchies, calendar, table store)
* ``plans``     the jobs themselves, one function per report or load
* ``streaming`` Structured Streaming versions of the loads
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
