"""Column expressions: time-zone-free time arithmetic and display text."""
