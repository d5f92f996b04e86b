"""Column functions: payload parsing, quality outcomes, JSON types and text cleaning."""
