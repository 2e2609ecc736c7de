"""Readers for the raw exports and writers for layer tables."""
