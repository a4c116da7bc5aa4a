"""Anomaly detectors, classifiers and generative models, trained in distributed passes over the data."""
