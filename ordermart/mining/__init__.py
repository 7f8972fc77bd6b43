"""Data mining on orders: market basket analysis, account linking and geographic clustering."""
