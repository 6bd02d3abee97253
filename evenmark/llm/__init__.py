"""Corpus preprocessing for language-model training: filtering, deduplication, scoring, tokenization and packing.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They process texts in full, without
truncation, and ignore all other columns regardless of name. When texts are tokenized or split, invalid UTF-8 bytes are
decoded as U+FFFD. The rest of the library does not depend on this subpackage.
"""
