"""Column expressions for time, geospatial data, money, numeric strings and JSON."""
