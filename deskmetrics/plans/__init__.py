"""Jobs and reports composed from the operators, and the per-table query functions."""
