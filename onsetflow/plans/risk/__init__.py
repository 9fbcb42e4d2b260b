"""Predict onset and clinical actions, and explain the predictions."""
