"""DataFrame transformations that work with any data contract."""
