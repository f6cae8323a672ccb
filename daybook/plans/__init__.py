"""Query plans for the two reports and their underlying traffic and subscription measures."""
