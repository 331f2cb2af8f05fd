"""Serving queries and analytics for Silver prices."""
