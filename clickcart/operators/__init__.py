"""Reusable steps on sessions, pageviews, users and baskets."""
