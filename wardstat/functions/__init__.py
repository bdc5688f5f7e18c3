"""Column expressions: time parsing, ages, codes, labels, text and hashing."""
