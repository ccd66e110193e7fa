"""Column expressions: time, coordinates, exact means, scoring rules and record parsing."""
