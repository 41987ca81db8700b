"""Column functions: exact parsing of API text and comment text handling."""
