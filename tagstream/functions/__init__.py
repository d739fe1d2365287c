"""Column expressions: tag matching and labels, envelopes, payload checks, feed dates."""
