"""Build versioned card and merchant profiles and join them to payments."""
