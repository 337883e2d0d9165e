"""DataFrame-to-DataFrame operators of both products."""
