"""Array and record operators on DataFrames."""
