"""Tests for the corpus operators. Set TOKENIZER_DIR to the directory containing the public tokenizer vocabularies."""
