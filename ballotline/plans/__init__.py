"""Whole jobs built from the operators: replies, replays and batch replays."""
