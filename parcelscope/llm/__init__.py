"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; :mod:`parcelscope.llm.queries` applies them to
whole tables.  Nothing outside this subpackage imports it.
"""
