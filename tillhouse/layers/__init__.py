"""Storage-independent bronze-to-silver and silver-to-gold transformations."""
