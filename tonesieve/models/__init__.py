"""Definitions, training, tuning, persistence and inference for the six classifiers."""
