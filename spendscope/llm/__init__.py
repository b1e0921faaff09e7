"""Preparation of text, page and vector collections for model training."""
