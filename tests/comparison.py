"""Helpers for order-independent row comparison and query plan inspection."""

import json
import math


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found  {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual) == len(expected)


def mask_nondeterministic_values(rows, columns, highest_stored_id=None):
    """Normalize JSON formatting and mask new URL ids, since both may vary between valid results."""

    def normalize_value(column, value):
        if (
            column == "id"
            and highest_stored_id is not None
            and value > highest_stored_id
        ):
            return "new"
        if column == "metadata" and value is not None:
            try:
                return json.dumps(json.loads(value), sort_keys=True)
            except ValueError:
                return value
        return value

    return [tuple(map(normalize_value, columns, row)) for row in rows]


def get_physical_plan(df):
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
