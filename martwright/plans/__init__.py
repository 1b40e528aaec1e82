"""Jobs and reports, organized by domain: retail, sales and appointments."""
