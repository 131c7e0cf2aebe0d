"""Predict online course completion from each learner's first days of activity, using Spark."""

__version__ = "0.1.0"
