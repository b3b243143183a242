"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and a thin query that
applies it to a table folder. Heavy per-row work runs on Arrow batches inside
Spark tasks; Spark partitions, shuffles and joins everything else.
"""
