"""Loaders for line-oriented text files and line tables, and text writers."""
