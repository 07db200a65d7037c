"""Sales and campaign feedback analytics on PySpark, in bronze, silver and gold layers."""
