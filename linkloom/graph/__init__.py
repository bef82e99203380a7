"""Structure of the link graph: components, paths, cohesion and similarity."""
