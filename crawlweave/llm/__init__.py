"""Prepare a corpus for language model training: extract, filter, deduplicate, mix and encode.

The subpackage is optional, and nothing else in the library imports it.
"""
