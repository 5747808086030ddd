"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``keyedflow.llm.jobs`` applies them to a folder of tables.
"""
