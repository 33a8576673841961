"""Preparing text collections for language-model training: deduplication,
source mixing, language and quality scoring, secret scans, page extraction,
tokenisation and vector search, as DataFrame -> DataFrame operators.

``jobs`` applies each operator to a folder of tables.
"""
