"""DataFrame-to-DataFrame transformations. They write nothing except checkpoints."""
