"""End-to-end jobs per corpus: language model, parallel text, reviews, sentences, trees, vectors and runs."""
