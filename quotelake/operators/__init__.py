"""DataFrame -> DataFrame transformations of the quote pipeline, batch or streaming."""
