"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator: DataFrame in, DataFrame out, for tables of
any size.  :mod:`wearline.llm.jobs` applies them to the tables of a folder.
"""
