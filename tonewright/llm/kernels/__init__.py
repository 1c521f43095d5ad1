"""NumPy and Arrow routines that the operators run inside their tasks, on bounded chunks of rows."""
