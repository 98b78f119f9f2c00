"""Column functions: time parsing, business rules and JSON field checks."""
