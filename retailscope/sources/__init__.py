"""Reading landed data and reading/writing saved tables."""
