"""Document scoring with language models and quality rules."""
