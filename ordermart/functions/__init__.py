"""Column-level functions: stamp text, date validation, currency names and the calendar."""
