"""Operators for preparing training text: archives, duplicates, quality, licences, tokens, mixing and packing."""
