"""Incrementally updated tables that tolerate job failures and batch replays."""
