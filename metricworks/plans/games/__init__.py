"""Video game catalogue: ingestion, cleaning, and score and platform reports."""
