"""Column expressions: payload decoding, two-decimal rounding, UTC time labels."""
