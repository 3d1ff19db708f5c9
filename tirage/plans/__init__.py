"""End-to-end plans of the forecast and the workload norms, and the jobs built on them."""
