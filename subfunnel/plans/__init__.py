"""Named jobs.

Each job takes a SparkSession and the folder holding the tables, reads what
it needs and returns a lazy DataFrame.  Jobs that write tables (ingests,
merges, streams) place them under the session's checkpoint folder.
"""
