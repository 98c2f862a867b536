"""Batch jobs that read from an input path and write their results to an output directory."""
