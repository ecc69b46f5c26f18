"""The book jobs: rating counts, catalogue authors and the co-author network."""
