"""DataFrame transformations that take no storage paths and write only scratch data."""
