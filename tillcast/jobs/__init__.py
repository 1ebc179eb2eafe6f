"""Batch jobs that write to an output directory and are safe to rerun."""
