"""Column expressions: array summaries, text handling and hash splitting."""
