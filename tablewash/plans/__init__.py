"""End-to-end jobs for the award-nomination, college and fast-food tables."""
