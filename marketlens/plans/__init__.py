"""Jobs that combine operators, persist shared inputs and write results."""
