"""Operators that prepare text corpora for language-model training: cleaning, deduplication, tokens, shards."""
