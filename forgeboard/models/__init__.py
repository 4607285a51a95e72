"""Silver and gold models, implemented as pure DataFrame transformations."""
