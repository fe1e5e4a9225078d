"""Named jobs.  Each takes a SparkSession and the directory holding the raw exports, plus its own
parameters, and returns a DataFrame; jobs that build tables also write them."""
