"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns); ``jobs`` applies them to whole tables in a data
folder.  Nothing outside this subpackage depends on it.
"""
