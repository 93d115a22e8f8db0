"""Fitting, cross-validating, tuning and saving classifiers."""
