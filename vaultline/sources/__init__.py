"""Reading and writing landing extracts and generated sales data."""
