"""Domain-agnostic DataFrame operators that take column names and limits as arguments."""
