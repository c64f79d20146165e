"""Preparation of text corpora for training language models.

Each module holds one operator that works on any DataFrame with an id and a text
(or url, html, turn) column; :mod:`tripweave.llm.jobs` applies them to a folder of tables.
"""
