"""Batch jobs that read from stores, apply operators, write the output and report results."""
