"""Sketches, samples and fitted models."""
