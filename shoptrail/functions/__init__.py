"""Column expressions that state the conventions of the action log, all built-in and JVM-side."""
