"""Social graph analysis based on messages, shared channels and physical proximity."""
