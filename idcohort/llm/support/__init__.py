"""Shared utilities for corpus operators: row keys, checkpoints, row numbering and byte buffers."""
