"""Relational operators of the pipelines: change application, expectations and table diffs."""
