"""Product reviews: text features, and models of helpful votes, sentiment and safety."""
