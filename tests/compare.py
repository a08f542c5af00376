"""Order-insensitive comparison of query results with a float tolerance."""

import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(a, b, digits=9):
    """True when the two lists of tuples hold the same rows, floats rounded."""
    na = sorted((tuple(_norm(v, digits) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v, digits) for v in r) for r in b), key=_key)
    if len(na) != len(nb):
        return False, f"{len(na)} rows against {len(nb)}"
    for x, y in zip(na, nb):
        if x != y:
            close = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9))
                for p, q in zip(x, y)
            )
            if not close:
                return False, f"first difference: {x} against {y}"
    return True, ""
