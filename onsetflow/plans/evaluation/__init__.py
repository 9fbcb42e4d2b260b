"""Evaluation of logged risk scores: ranking, calibration, ablation and timeliness."""
