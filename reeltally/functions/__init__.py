"""Column expressions for cleaning and scoring. All of them run inside the JVM."""
