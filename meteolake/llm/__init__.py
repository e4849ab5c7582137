"""Operations on text corpora, web pages and embeddings for preparing language-model training data."""
