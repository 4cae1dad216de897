"""Inventory reports for the landing folders and the tables in a namespace."""
