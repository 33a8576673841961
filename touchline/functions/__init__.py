"""Column expressions, text rendering and ranking helpers shared by operators."""
