"""Composition of the layers into a warehouse, and the runnable jobs."""
