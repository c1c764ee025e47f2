"""Readers and writers: landed tables, CSV, polygon layers and the covariate cache."""
