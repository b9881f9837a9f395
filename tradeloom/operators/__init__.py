"""DataFrame transformations and the batch jobs built from them."""
