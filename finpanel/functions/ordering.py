"""Sort orders as lists of ascending SQL expressions, each optionally ending in ``NULLS LAST``."""

from collections.abc import Iterable

_NULLS_LAST = " NULLS LAST"


def nulls_last(columns: Iterable[str]) -> list[str]:
    """Return a sort order with ``NULLS LAST`` applied to each column."""
    return [column + _NULLS_LAST for column in columns]


def sort_key_sql(order: Iterable[str]) -> str:
    """Return SQL for a struct sort key (fields ``k0``, ``k1``, ...) equivalent to ``order``."""
    key_exprs = []
    for term in order:
        expr = term.removesuffix(_NULLS_LAST)
        key_exprs += [expr] if expr == term else [f"{expr} IS NULL", expr]
    fields = ", ".join(
        f"'k{index}', {key_expr}" for index, key_expr in enumerate(key_exprs)
    )
    return f"named_struct({fields})"
