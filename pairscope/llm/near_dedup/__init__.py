"""Near-duplicate document clustering using min-max hashing of word shingles."""
