"""Readers of the typed inputs and loaders of the raw JSON files."""
