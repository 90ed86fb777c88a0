"""Preparation of language-model training data: language identification, duplicate
removal, quality rules, source mixing, scoring, search, chat formatting and packing.

Each module holds one operator over a DataFrame; ``queries`` applies them to the
tables of one folder.  Nothing else in the package depends on this subpackage.
"""
