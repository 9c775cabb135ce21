"""Preparing training text: scoring, counting, deduplicating, mixing and writing documents for language models.

Every operator takes and returns DataFrames. Whole texts are read, whatever their length, and texts
stay where they are: what moves between machines are hashes, counts and ids.
"""
