"""DataFrame operators: pages, chunks, embeddings, vectors, search, generation and index upkeep."""
