"""Raw tables, CSV files and the warehouse catalog."""
