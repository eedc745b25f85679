"""Table-level operators: ordering, vocabularies, encoding, sequences, sampling and metrics."""
