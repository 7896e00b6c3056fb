"""Batch jobs that compose operators and write tables under an output directory. All are safe to rerun."""
