"""Language identification with a byte-level bidirectional gated recurrent network."""
