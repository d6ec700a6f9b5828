"""DataFrame-to-DataFrame operators built from Spark's built-in expressions."""
