"""Machine learning on the donation graph: prediction, role discovery and embeddings."""
