"""DataFrame-to-DataFrame transformations.

All operators follow one rule to handle data skew. A series may have any number of stored rows, but
only one per calendar day after cleaning. Rows are therefore aggregated by series and day first,
which allows partial aggregation before the shuffle, and only then windowed or grouped further.
"""
