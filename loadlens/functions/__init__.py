"""Column expressions and aggregate builders, all JVM-side built-ins."""
