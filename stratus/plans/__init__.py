"""The weather jobs, composed from the generic operators."""
