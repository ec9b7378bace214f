"""Models trained on the reviews and the catalogue."""
