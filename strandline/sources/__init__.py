"""Typed loaders for the cohort tables and writers for text hand-off formats."""
