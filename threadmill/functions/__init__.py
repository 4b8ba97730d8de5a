"""Column expressions. All are built from native Spark functions and run in the JVM."""
