"""Product catalogue jobs: cleaning, encoding, sampling and detecting products with an electrical plug."""
