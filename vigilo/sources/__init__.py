"""Reading source tables and writing metric tables."""
