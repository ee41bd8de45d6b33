"""Batch plans: silver and gold tables and the reports built on them."""
