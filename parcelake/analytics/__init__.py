"""Reports on data quality, deliveries, sales, buyers and geography."""
