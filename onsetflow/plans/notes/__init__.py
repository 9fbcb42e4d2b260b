"""Temporal embedding pooling and text analysis for clinical notes."""
