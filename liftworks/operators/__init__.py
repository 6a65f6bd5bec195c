"""DataFrame transformations. They never write outside the checkpoint directory."""
