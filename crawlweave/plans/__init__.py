"""Utilities that keep query plans short, fault-tolerant and resistant to data skew."""
