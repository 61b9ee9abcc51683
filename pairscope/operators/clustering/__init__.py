"""Euclidean and spherical k-means, with multiple models sharing each pass over the points."""
