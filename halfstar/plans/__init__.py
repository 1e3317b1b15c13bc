"""End-to-end batch jobs that take input DataFrames and write their results to an output directory."""
