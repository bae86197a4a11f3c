"""Data quality checks that account for retained, dropped and duplicate rows in the star schema."""
