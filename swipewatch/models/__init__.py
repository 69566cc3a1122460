"""Classifier training, scoring and persistence as model bundles."""
