"""Prepare text for language model training: filtering, deduplication, scoring, formatting and tokenization.

A *document* is a row with an integer `doc_id` and a `text` column. Every operator treats null text as empty, ignores
all other columns regardless of name, and returns an empty result for empty input. See this package's README.md.
"""
