"""Models trained on the posts and on hand-labelled words."""
