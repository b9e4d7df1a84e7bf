"""DataFrame transformations that implement the business logic and write no output."""
