"""Main-text extraction from web pages. See ``extraction`` for the DataFrame operator."""
