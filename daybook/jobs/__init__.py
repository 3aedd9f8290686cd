"""Batch jobs that read and write tables and are safe to rerun."""
