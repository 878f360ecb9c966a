"""Finding and masking personal data with column expressions only."""
