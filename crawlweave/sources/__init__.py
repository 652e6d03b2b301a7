"""Readers and writers for input tables, batch archives, stores and indexes."""
