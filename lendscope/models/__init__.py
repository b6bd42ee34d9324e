"""Machine learning models. All passes over the data run in Spark; only fixed-size parameters reach the driver."""
