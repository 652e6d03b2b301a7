"""Composite sort keys for pairs of integers."""


def sortable_pair(first: str, second: str) -> str:
    """Build SQL that packs an integer of up to 18 digits and a bigint into one decimal sort key.

    Unlike a struct, a decimal can be compared inside Spark's hash aggregation, so finding the
    earliest or latest row of each group needs no sort.
    """
    return f"CAST({first} AS DECIMAL(18, 0)) * {10**20}BD + {second}"
