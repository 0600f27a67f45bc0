"""Column expressions shared by all jobs; every one is a built-in Spark expression."""
