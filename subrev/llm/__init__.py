"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a function of DataFrames with its own
parameters, and a ``run_*`` job of ``(spark, data_dir)`` over the tables
``documents``, ``labels``, ``benchmark`` or ``embeddings``.
"""
