"""Column builders: trip measures, calendar parts, cleaning rules, request fields."""
