"""Dashboards, reports and models, implemented as DataFrame transformations."""
