"""Domain-independent operators: skew-resistant joins, global ordering and graph algorithms."""
