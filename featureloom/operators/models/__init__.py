"""Training, scoring and evaluation of regression and classification models."""
