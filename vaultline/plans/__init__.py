"""Plans: the sales warehouse wired from operators, its storage and its runs."""
