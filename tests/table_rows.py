"""Rows of a DataFrame in a fixed order."""


def rows(df, *cols):
    """Sorted tuples of the given columns, for order-free comparison."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))
