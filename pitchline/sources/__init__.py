"""Reading and writing the football tables."""
