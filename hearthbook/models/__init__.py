"""Modelling jobs for rating, reserving, retention, segmentation and pricing."""
