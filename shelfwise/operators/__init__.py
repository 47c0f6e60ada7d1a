"""DataFrame-to-DataFrame operators of the sales analytics engine."""
