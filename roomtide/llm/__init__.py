"""Text corpus preprocessing for language model training.

Operators take a DataFrame with at least ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""
