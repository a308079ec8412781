"""End-to-end jobs over a folder of input tables.

``workspace.Workspace`` reads the input tables and derives the shared
intermediate tables lazily; ``jobs`` holds one function per job, each taking a
``SparkSession`` and the folder of input tables and returning a DataFrame.
"""
