"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables with declared schemas, does its work
on the executors, and returns a DataFrame.  Jobs that write tables put them
in a fresh folder below ``spark.checkpoint.dir`` unless given an output
folder, and return what they wrote, read back.
"""
