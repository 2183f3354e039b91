"""Operators for preparing language-model training text: scoring, filtering, de-duplication, tokens."""
