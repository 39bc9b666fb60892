"""Readers and writers: project tables, the location seed, API responses, landed batches."""
