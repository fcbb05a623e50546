"""Preparing text corpora for model training: language, duplicates, leaks, secrets, mixing and chat."""
