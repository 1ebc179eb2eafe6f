"""Fitting, saving, applying and evaluating forecast models."""
