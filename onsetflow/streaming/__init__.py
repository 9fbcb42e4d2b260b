"""Structured Streaming implementations of the features, care stages and risk scores.

Chart events can arrive days late and must still be included. A watermark would drop them, and
without one the state store would grow unbounded. Most jobs therefore keep their state in the
output table: each micro-batch is aggregated, merged with the affected stored rows, and upserted
under the batch's tag. The result is independent of arrival order and batch boundaries.
"""
