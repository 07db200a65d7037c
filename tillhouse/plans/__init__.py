"""Batch jobs that read and write the store: loads, builds and the pipeline run that orchestrates them."""
