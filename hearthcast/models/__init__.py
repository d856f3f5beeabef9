"""MLlib training, evaluation and scoring of the cold-day classifier."""
