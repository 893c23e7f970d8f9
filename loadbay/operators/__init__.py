"""DataFrame transformations that are independent of job configs and specific paths."""
