"""Fitting, saving, resolving and applying binary classifiers."""
