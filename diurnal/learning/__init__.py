"""Model fitting. Spark reduces the data to fixed-size sufficient statistics; only these are processed on the driver."""
