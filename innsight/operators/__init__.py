"""DataFrame-to-DataFrame lodging operators."""
