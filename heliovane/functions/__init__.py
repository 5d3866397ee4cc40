"""Column expressions: calendar, scores, JSON fields, geometry and exact statistics."""
