"""Sources: landed files and tables turned into typed DataFrames."""
