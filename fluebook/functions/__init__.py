"""Column expressions for cells, CSV text, ratios and UTC time, and two small NumPy routines."""
