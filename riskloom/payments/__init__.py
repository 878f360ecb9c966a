"""Payment ingestion: decoding, validation, delivery ordering and fraud labels."""
