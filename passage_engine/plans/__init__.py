"""Jobs: each takes a SparkSession and the folder holding the service's tables, and returns a DataFrame."""
