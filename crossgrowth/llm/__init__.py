"""Operators that clean, de-duplicate and mix text corpora for model training."""
