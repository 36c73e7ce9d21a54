"""Column expressions over single rows and row pairs. Nothing here triggers a Spark job."""
