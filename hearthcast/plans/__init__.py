"""Composite jobs built from the operators: features, history, scoring, training."""
