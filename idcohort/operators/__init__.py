"""DataFrame transformations for sampling and extraction."""
