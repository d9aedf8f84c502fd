"""Preparation of training text for language models: duplicates, quality, safety, mixing, packing."""
