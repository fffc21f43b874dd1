"""DataFrame transformations. Their only writes are intermediate results in the scratch directory."""
