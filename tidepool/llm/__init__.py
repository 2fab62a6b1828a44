"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames, runs on whole texts, and cuts long lineages with
tables written below the session's shared checkpoint folder. ``queries`` applies the operators to
the tables of a data folder.
"""
