"""Pipelines for the cafe's orders and fruit options."""
