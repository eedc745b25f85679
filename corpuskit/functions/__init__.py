"""Column-level building blocks: text normalisation, tokenizers, n-grams and array helpers."""
