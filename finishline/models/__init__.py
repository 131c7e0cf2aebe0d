"""Training, validation, scoring and feature selection for the completion model."""
