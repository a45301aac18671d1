"""Preparing text corpora for language-model training.

Cleaning, scoring, de-duplicating, mixing and packing documents, each as Spark jobs over
tables of any size. Every operator takes a DataFrame, reads only the columns it names (other
columns never clash with its own) and has a defined result for nulls, empty texts, repeated rows
and empty tables. ``queries`` holds the jobs of ``(spark, data_dir)`` over the stored tables.
"""
