"""Prepare text corpora for language model training: filter, deduplicate, decontaminate, tokenize and pack.

Operators take DataFrames with an integer `doc_id` and a `text` column, and always process the full text. They
select the columns they need by name, so extra columns never interfere, regardless of their names. Empty input
produces empty output. Invalid UTF-8 bytes are decoded as U+FFFD. Nothing else in the library depends on this package.
"""
