"""Column expressions for time, geometry, keys and JSON, all evaluated inside the JVM."""
