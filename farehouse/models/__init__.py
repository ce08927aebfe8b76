"""Models fitted on the fact table, and recommendations derived from them."""
