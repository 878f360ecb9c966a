"""Tests for the riskloom library."""
