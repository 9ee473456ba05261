"""Column-level building blocks: valuation formulas and labels."""
