"""Column expressions: geodesy, validity predicates, time parsing and formatting."""
