"""Statistical models of courses and students, fitted on the star schema."""
