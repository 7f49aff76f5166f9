"""DataFrame transformations. Key, ordering and time columns are always passed as arguments."""
