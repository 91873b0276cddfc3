"""Preparing text corpora for language-model training: sharding, exact and
near de-duplication, toxicity scores, tokenising, packing, web archives, URL
rules and licence scans.

Each operator is a module of its own that takes and returns DataFrames;
``queries`` applies them to the tables of a corpus folder. An operator reads
only the columns that its arguments name, so further columns of the input,
whatever their names, never matter.
"""
