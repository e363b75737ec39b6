"""DataFrame-to-DataFrame operators of the shop jobs."""
