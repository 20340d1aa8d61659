"""Point-in-time microstructure features, computed without look-ahead."""
