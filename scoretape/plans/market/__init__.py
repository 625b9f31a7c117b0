"""Refresh jobs, data quality checks and analytics for daily market prices."""
