"""DataFrame-to-DataFrame jobs: flattening, cohort tables, kidney criteria and analytics."""
