"""Text-corpus operators for preparing training data: filtering, deduplication,
mixing, search and tokenisation of a ``documents`` table.

Each module holds one operator with its own general interface and the named job
that applies it to a whole table folder.
"""
