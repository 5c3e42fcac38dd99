"""Data marts and reports derived from clicks, sessions and orders."""
