"""Labelled training data: anchors, labels, prediction point features and sequences."""
