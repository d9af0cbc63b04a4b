"""Column expressions and small reusable aggregations (all JVM-side)."""
