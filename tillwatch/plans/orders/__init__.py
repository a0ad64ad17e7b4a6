"""Orders, their payment attempts and their customers."""
