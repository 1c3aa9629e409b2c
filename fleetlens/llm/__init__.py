"""Operators that prepare text, pages and conversations for training language models."""
