"""Column helpers and scalar expressions shared by the pipeline stages."""
