"""The retail sales mart, its reports and its customer models."""
