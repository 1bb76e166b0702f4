"""Domain-independent DataFrame operators that return exact results even with skewed keys."""
