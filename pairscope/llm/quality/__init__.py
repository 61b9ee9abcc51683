"""Text quality scoring with an additive model over simple features."""
