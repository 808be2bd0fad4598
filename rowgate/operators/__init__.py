"""Generic DataFrame transformations that take columns, rules and thresholds as arguments."""
