"""Preparation of text corpora for language-model training: filtering, deduplication, tokenisation and packing.

Every operator takes and returns DataFrames; the ``*_job`` function beside it reads the tables of a folder.
"""
