"""Query plan helpers shared by the operators: skew-safe joins, distributed ranking and checkpointing."""
