"""Model definitions, their dependencies, and the jobs that build and refresh them."""
