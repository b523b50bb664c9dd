"""Web archives, capture indexing, and main text extraction from web pages."""
