"""Token counting, SentencePiece encoding and training sequence packing."""
