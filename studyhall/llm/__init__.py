"""Operators that prepare text for language-model training.

Language identification, page text extraction, quality scoring, sharding,
near-duplicate detection, web archives, benchmark decontamination,
pseudonyms for personal data, vector search and tokenization.  Each module
holds one operator as a DataFrame -> DataFrame function; ``jobs`` applies them
to the tables of a data folder.
"""
