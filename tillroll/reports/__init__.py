"""Business reports. Each takes a SparkSession and the location of the shop's source tables."""
