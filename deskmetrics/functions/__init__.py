"""Column expressions: time parts and SLA verdicts."""
