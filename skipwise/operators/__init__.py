"""Time-windowed aggregation, point-in-time joins and online-table operators."""
