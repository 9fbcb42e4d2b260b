"""Sepsis-3 cohort selection and onset times."""
