"""Column expressions for cleaning, dates, seeded random values, exact measures and formatting."""
