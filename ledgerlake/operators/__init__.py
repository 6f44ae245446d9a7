"""Table transforms: bronze, silver, gold, quality, analytics and more."""
