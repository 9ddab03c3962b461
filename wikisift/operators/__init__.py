"""DataFrame -> DataFrame transformations over the master tables."""
