"""DataFrame-to-DataFrame transformations. Operators do not publish output tables."""
