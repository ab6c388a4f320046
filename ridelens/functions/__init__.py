"""Column expressions shared by the operators: date and time, parsing, bands, aggregates and statistics."""
