"""Operators that turn a text corpus into training data for language models.

Documents are rows with a BIGINT ``doc_id`` and a ``text`` column. Unless documented otherwise, null text is
treated as empty, every row is a document even if its id is null or duplicated, empty input produces empty
output, and extra columns are ignored regardless of their names. Nothing else in the library imports this package.
"""

from waypost.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
