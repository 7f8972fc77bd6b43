"""Warehouse models: nine staging views, the star schema and its extensions."""

from ordermart.models.registry import Models

__all__ = ["Models"]
