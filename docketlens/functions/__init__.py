"""Column expressions: dates and buckets, docket text parsing, geometry, colour."""
