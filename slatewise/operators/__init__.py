"""DataFrame-to-DataFrame transformations, independent of where the input data is stored."""
