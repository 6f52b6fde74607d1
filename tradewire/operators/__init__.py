"""DataFrame -> DataFrame transforms. Each works on batch input, and the row-wise ones on
streaming input too."""
