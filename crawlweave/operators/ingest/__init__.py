"""Ingestion operators that merge crawler payloads into the stored crawl state."""
