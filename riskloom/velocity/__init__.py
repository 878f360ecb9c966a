"""Per-card velocity features over the trailing minute, hour and day of each payment."""
