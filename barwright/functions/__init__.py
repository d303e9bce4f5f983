"""Column expressions for timestamps and prices, and helpers for building expressions."""
