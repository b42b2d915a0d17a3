"""Column builders for the scalar rules of the warehouse."""
