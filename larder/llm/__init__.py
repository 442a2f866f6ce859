"""Operators that prepare text, pages, chats and embeddings for model training."""
