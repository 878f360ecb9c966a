"""Tokenization of texts into token ids and training sequences."""
