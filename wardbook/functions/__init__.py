"""Column expressions for label normalization, calendar periods, exact rounding and parsing."""
