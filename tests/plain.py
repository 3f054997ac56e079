"""Plain Python counterparts of rules that several jobs share."""

from __future__ import annotations


def norm(name) -> str:
    return (name or "").strip().lower()


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def close(got, want, places=1e-9) -> bool:
    """Whether two lists of rows are equal, apart from rounding."""
    if len(got) != len(want):
        return False
    for a, b in zip(got, want, strict=True):
        for x, y in zip(a, b, strict=True):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if abs(x - y) > places * max(1, abs(y)):
                    return False
            elif x != y:
                return False
    return True
