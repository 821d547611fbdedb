"""Preparation of language-model training data: tokens, quality, duplicates, packing.

Each module holds one operator and, below it, the job that applies the
operator to the tables of a data folder.  Nothing outside this subpackage
imports it.
"""
