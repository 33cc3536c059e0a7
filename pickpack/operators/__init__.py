"""Reusable DataFrame operators: version filtering, dimension lookups,
week ranking and holiday counting."""
