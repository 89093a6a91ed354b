"""NumPy kernels that run in Spark tasks on bounded batches of rows."""
