"""DataFrame transformations. All support streaming DataFrames unless documented otherwise."""
