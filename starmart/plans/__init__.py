"""Warehouse models, KPIs and analyses composed from the operators."""
