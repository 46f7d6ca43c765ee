"""Fitting, storing, resolving and applying models."""
