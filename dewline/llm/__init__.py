"""Prepare text corpora for language model training: extraction, filtering, deduplication and tokenisation.

Nothing else in the library depends on this package. Its operators take DataFrames with ``doc_id`` and ``text``
columns (or ``page_id``, ``url`` and ``html``); :mod:`dewline.llm.plans` applies them to stored tables.
"""
