"""Preparation of text corpora for language-model training.

Operators take a DataFrame of documents (``doc_id``, ``text`` and whatever
other columns it has) and return a DataFrame; jobs of the form
``(spark, folder)`` run one operator over a folder of tables.
"""
