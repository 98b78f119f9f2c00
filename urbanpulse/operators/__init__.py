"""DataFrame operators: decode, clean, dimensions, facts, analytics, state and live views."""
