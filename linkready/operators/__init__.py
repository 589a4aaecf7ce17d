"""DataFrame transformations that work with any source Spark can read."""
