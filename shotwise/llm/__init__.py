"""Operators that turn a raw text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. The rest of the
library does not depend on this package.
"""
