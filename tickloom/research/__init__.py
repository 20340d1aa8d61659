"""Labels, entry rules, exits, signal studies and the volatility model."""
