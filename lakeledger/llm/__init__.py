"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames. Per-row work runs in Arrow
batches on the executors, joins and grouping run as Spark shuffles, and
nothing that grows with the corpus passes through Spark's driver.
"""
