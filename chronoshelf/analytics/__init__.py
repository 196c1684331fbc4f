"""Reports, estimates and models over the catalog, the change log and the price history."""
