"""Business metrics over gold events."""
