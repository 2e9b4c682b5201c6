"""DataFrame-in, DataFrame-out operators of the roll-up, clustering and scoring work."""
