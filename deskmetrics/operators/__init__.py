"""DataFrame operators: processing, roll-ups, filters, rankings, versions and checks."""
