"""DataFrame-to-DataFrame transformations. They take no file paths; the row-wise ones also support streaming."""
