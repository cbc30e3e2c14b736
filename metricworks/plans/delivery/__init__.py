"""Food delivery analytics: audience and earnings reports, dashboard refresh and city comparisons."""
