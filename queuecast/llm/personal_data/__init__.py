"""PII detection and redaction using validated regex matches, plus a conditional random field (CRF) for other cases."""
