"""Column-level expressions: parsers, bands, tiers, rounding."""
