"""The analyses, each a function from DataFrames to a DataFrame plus a job that reads a folder."""
