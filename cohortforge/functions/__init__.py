"""Column expressions for cleaning and parsing. All of them run natively in the JVM."""
