"""Assembled plans: the pipeline, named queries and batch jobs."""
