"""Operators that prepare a text corpus for training language models.

Input DataFrames have ``doc_id`` and ``text`` columns, or ``vec_id`` and ``embedding`` for
nearest-neighbour search. Other columns pass through unless an output column of the same name
overwrites them. ``queries`` applies each operator to a directory of tables.
"""
