"""DataFrame -> DataFrame operators of the daily transform and merge."""
