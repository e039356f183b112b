"""DataFrame -> DataFrame operators of the play log, box scores and season tables."""
