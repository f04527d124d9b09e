"""Domain-agnostic, skew-tolerant DataFrame operators."""
