"""Preparation of text, chat and vector data for language-model training."""
