"""Table builders, reports, analyses and the jobs that run them."""
