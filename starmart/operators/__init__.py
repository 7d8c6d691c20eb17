"""DataFrame -> DataFrame operators: cleaning, validation, keys, lookups, the star model."""
