"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Operators ignore columns they do not use, and an
added column overwrites any existing column of the same name. The rest of the library does not depend on this package.
"""
