"""End-to-end batch jobs. Each takes paths, runs in Spark and publishes its output."""
