"""Readers for the input tables, and writers for files and incrementally updated tables."""
