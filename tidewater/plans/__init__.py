"""Named jobs over the project tables. Each job takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that write take an output folder too."""
