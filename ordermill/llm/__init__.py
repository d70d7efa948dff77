"""Text corpus preparation for LLM training: filter, deduplicate, mix, pack and store.

Nothing else in the library imports this package.
"""
