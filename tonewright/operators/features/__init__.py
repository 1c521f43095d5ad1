"""Convert ``terms`` to sparse vectors using a learned vocabulary or hashed TF-IDF."""
