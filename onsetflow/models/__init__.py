"""Model fitting. Training examples stay in Spark; only parameters and gradients are collected."""
