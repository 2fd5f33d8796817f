"""Operators that prepare text, page, chat and embedding tables for training language models."""
