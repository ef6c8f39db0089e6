"""Reading, validating, staging and writing tables."""
