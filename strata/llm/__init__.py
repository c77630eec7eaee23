"""Operators that clean, measure and pack text corpora for model training."""
