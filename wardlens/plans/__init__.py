"""DataFrame transformations that build the hospital's tables and metrics. Nothing here publishes output."""
