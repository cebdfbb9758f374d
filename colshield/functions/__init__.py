"""Column expressions for cell classification, encryption and column name handling."""
