"""DataFrame-to-DataFrame operators of the forecast and the workload norms."""
