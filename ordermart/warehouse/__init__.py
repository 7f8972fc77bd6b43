"""Warehouse storage: layers and replaceable tables."""

from ordermart.warehouse.layers import Layers, Warehouse
from ordermart.warehouse.table import StoredTable

__all__ = ["Layers", "StoredTable", "Warehouse"]
