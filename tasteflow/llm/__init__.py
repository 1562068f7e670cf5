"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``
(other columns are carried along or ignored, whatever their names) and
accepts null and empty texts, repeated rows and empty tables; each module
states what these cases give.
"""
