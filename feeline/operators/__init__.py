"""Core business logic, implemented as DataFrame transformations."""
