"""Column expressions for parsing, tokenization, arithmetic and label formatting."""
