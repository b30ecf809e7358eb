"""Models for clustering free-form turfs and for scoring people and knocks."""
