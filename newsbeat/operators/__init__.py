"""DataFrame transformations that turn raw responses and messages into scored articles."""
