"""Jobs over a text corpus: preparing documents, pages and vectors for training language models."""
