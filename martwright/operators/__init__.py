"""DataFrame transformations that Spark lacks or that must handle skewed keys."""
