"""Silver and gold layer models, implemented as DataFrame transformations."""
