"""Preparing text and vector collections for training language models."""
