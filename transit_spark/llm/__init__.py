"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames with one document per row. Work on texts runs
in Arrow batches inside Spark tasks; grouping, sorting, joining and counting across
documents is left to Spark.
"""
