"""Operators for preparing language-model training data, from language ID to packing."""
