"""Readers for the input tables and the schema registry, and writers for job outputs."""
