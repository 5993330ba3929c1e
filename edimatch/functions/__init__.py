"""Column expressions: strict parsing, text clean-up, URLs, keys, arithmetic, geo."""
