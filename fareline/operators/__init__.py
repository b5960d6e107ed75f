"""DataFrame-to-DataFrame transformations over trip records."""
