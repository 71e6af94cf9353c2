"""Driver activity analysis across the taxi and for-hire sectors."""
