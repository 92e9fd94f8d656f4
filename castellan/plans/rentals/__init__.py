"""Questions, quality checks and order statistics over the film-rental database."""
