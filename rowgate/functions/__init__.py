"""Column expressions that require no shuffles or I/O."""
