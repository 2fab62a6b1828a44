"""Delivery: CSV folders, database tables, key-value hashes and search indexes."""
