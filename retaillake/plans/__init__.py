"""Table jobs: Silver cleaning, promotion into the lake, reports and batch builds."""
