"""Column helpers shared by the jobs; all are built-in Spark expressions."""
