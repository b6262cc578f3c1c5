"""DataFrame-to-DataFrame operators of the netting engine."""
