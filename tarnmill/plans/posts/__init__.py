"""Pipelines that flatten nested JSON social posts into hashtags and links."""
