"""Jobs composed from the operators: cleaning, analytics, merges and batch runs."""
