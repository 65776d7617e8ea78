"""Station-to-station ride analytics for bike-share schemes, built on PySpark."""
