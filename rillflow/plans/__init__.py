"""End-to-end jobs. Each takes a session and the folder holding the input
tables (or an input folder), runs the job on Spark and returns its result as a
DataFrame."""
