"""Patient similarity and the graph linking patients to diagnosis, medication and lab codes."""
