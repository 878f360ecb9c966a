SELECT TIMESTAMPTZ '2025-04-15 00:00:00+00' AS checked_at
