"""Column expressions: time arithmetic, strict JSON parsing, rolling means and small linear systems."""
