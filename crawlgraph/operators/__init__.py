"""DataFrame transformations that chain with ``DataFrame.transform`` and preserve the caller's other columns."""
