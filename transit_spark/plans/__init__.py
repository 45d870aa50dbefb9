"""End-to-end jobs over a feed folder.

Each function takes a SparkSession and the folder holding the feed's stored
tables, composes operators into one lazy plan and returns its DataFrame.  Jobs
whose purpose is to store a table also write it, under the shared folder named
by the session's ``spark.checkpoint.dir`` unless a target is given.
"""
