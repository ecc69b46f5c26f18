"""Column expressions for number parsing, safe arithmetic, text normalisation and deterministic random values."""
