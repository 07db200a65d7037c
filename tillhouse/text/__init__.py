"""Language detection, translation and sentiment scoring, implemented as joins against model tables."""
