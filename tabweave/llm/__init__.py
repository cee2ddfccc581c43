"""Operators that turn web pages, documents and conversations into training data for language models.

Each module implements one DataFrame or column operator; ``jobs`` applies them to the team's tables.
Nothing else in the library depends on this package.
"""
