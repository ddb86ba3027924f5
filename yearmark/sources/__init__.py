"""Reading input tables and writing job outputs."""
