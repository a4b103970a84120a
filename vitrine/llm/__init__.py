"""Operators that prepare text for language-model training.

Each module holds one operator; ``jobs`` applies them to whole tables.
Nothing else in the library imports this subpackage.
"""
