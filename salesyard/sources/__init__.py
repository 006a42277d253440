"""Sources: stored tables, typed schema loads and landed CSV files."""
