"""Readers and writers for input tables, text files, job outputs and saved models."""
