"""Helpers for building array expressions. Arguments and return values are SQL strings."""


def let(body: str, /, **values: str) -> str:
    """Bind ``values`` as variables in ``body``, evaluating each once and in order."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Build SQL for the prefix scan of a named integer array in O(log n) passes.

    ``combine`` is a template with two operand placeholders (addition by default). Its identity
    element must be 0.
    """
    step = combine.format("own", "coalesce(get(totals, place - shiftleft(1, pass)), 0)")
    return f"""aggregate(sequence(0, int(log2(size({values}) + 1))), {values},
        (totals, pass) -> transform(totals, (own, place) -> {step}))"""
