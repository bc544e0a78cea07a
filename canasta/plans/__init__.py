"""Ready-to-run reports and jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
and returns a lazy DataFrame (jobs write their tables first and return
what they wrote).
"""
