"""DataFrame -> DataFrame operators. Column names default to the canonical ones."""
