"""Operators that prepare text, pages, conversations and vectors for language-model training."""
