"""Jobs: each module holds DataFrame transforms and the table-level job functions."""
