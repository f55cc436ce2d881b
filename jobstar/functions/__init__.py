"""Column expressions over posting fields; all run as native Spark expressions."""
