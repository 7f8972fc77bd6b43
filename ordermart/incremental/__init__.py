"""Incrementally update tables from order changes, and track history that a full reload would lose."""
