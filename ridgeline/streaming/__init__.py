"""Incremental targets and stream wrappers around the batch operators."""
