"""Operators that clean, label, deduplicate and mix text corpora for model training."""
