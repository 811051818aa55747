"""Column expressions for timestamps, exact arithmetic, message ids, weather formulas and geometry."""
