"""End-to-end jobs. Each job takes a SparkSession and the folder holding the raw
tables, reads what it needs, and returns its result as a DataFrame. Jobs that
store data write below the shared folder named by ``spark.checkpoint.dir``."""
