"""I/O for input tables, CSV deliveries, output folders and updatable tables."""
