"""Analytical queries on the gold tables that supplement the dashboard."""
