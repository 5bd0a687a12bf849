"""DataFrame transformations for the warehouse layers, plus general-purpose utilities."""
