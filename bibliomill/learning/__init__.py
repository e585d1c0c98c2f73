"""Models trained on book terms: clustering, topic models, embeddings and classifiers."""
