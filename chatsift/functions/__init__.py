"""Column-expression building blocks: payload parsing, tokens, sentiment, time, JSON."""
