"""Preparing text corpora for language-model training.

Each module holds one operation on a table of texts (or urls, pages, vectors)
as a ``DataFrame -> DataFrame`` function; :mod:`viewlog.llm.queries` applies
them to whole tables of a data folder.  Nothing outside this package imports it.
"""
