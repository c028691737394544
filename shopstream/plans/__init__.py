"""End-to-end jobs. Each takes the Spark session and the folder of the shop's tables."""
