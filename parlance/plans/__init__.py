"""Whole jobs: each function takes a SparkSession and the folder holding the
raw tables, runs a stage end to end and returns its result as a DataFrame.
Jobs whose purpose is a table (episodes, merged results, chunks, 16 kHz
frames) also write it, under the session's output folder."""
