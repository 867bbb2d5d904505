"""Readers for input tables and writers for data products, persisted tables and intermediate results."""
