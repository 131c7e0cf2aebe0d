"""Point-in-time aggregates over users, interactions, steps, lessons and sections."""
