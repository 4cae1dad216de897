"""Geospatial analysis of shops and eateries relative to the cafe and the trails."""
