"""Ingest source files into typed tables and validate their contents."""
