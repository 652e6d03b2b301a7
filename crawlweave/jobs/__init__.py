"""Batch jobs. Each reads one version of a store and publishes the next."""
