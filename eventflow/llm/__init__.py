"""Jobs that prepare text, embeddings, web pages and chats for training language models."""
