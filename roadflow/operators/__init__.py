"""Reusable DataFrame transformations of the roadflow jobs."""
