"""Operators for preparing LLM training corpora. The rest of the library does not depend on them."""
