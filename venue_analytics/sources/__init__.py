"""Reading inputs and feeds, and writing stored tables."""
