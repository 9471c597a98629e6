"""Table readers, schema checks, sinks and the synthetic ticket source."""
